-- uses: archive_events, keyed_events
SELECT device_id, raw_device_id, resolution, user_agent,
    NULL::VARCHAR AS os, NULL::VARCHAR AS device_model, NULL::VARCHAR AS device_type
FROM keyed_events
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY event_time NULLS LAST,
        raw_device_id NULLS FIRST, resolution NULLS FIRST, user_agent NULLS FIRST
) = 1
