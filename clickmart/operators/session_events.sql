-- The rows of timed_events that have a device and a time, with the number of their session.
SELECT *, (sum(opens) OVER (PARTITION BY device_id ORDER BY micros))::INTEGER AS session_number
FROM (
    SELECT *,
        IF(micros - lag(micros) OVER (PARTITION BY device_id ORDER BY micros) <= 1800000000, 0, 1)
            AS opens
    FROM timed_events
    WHERE device_id != '' AND micros IS NOT NULL
)
