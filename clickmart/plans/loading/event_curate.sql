-- uses: archive_events, flat_events
SELECT original_id, event_time, product_id, store_id, user_id_db, device_id, ip, user_agent,
    resolution, api_version, local_time, show_recommendation, current_url, referrer_url,
    email_address, recommendation, utm_source, utm_medium, collection, option_json
FROM flat_events
