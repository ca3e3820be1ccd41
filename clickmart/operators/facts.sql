-- One fact for each row of timed_events.
-- uses: keyed_events
SELECT view_id, product_id, device_id, date_id, store_id, user_id, NULL::INTEGER AS location_id,
    ip AS ip_address, api_version, referrer_url,
    (micros - (micros % 1000000 + 1000000) % 1000000) // 1000 AS time_stamp
FROM keyed_events
