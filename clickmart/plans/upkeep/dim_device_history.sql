-- uses: device_events
WITH setups AS (
    SELECT device_id, event_time, user_agent, resolution
    FROM device_events
    WHERE user_agent != '' AND resolution != ''
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_time ORDER BY user_agent DESC, resolution DESC
    ) = 1
), changes AS (
    SELECT * FROM setups
    QUALIFY [user_agent, resolution] IS DISTINCT FROM
        lag([user_agent, resolution]) OVER (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id, (row_number() OVER history)::INTEGER AS version, user_agent, resolution,
    event_time AS valid_from, lead(event_time) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY device_id ORDER BY event_time)
