-- uses: archive_events, keyed_events
SELECT user_id, email_address
FROM keyed_events
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY event_time NULLS LAST, email_address NULLS FIRST
) = 1
