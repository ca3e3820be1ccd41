-- uses: device_events
WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY device_id ORDER BY micros RANGE 59999999 PRECEDING) AS n
    FROM (SELECT DISTINCT device_id, micros, event_time FROM device_events)
)
SELECT device_id, max(n) AS peak_load, first(event_time ORDER BY n DESC, micros) AS peak_time,
    count(*) FILTER (n >= 10) AS burst_times, count(*) AS event_times
FROM loads
GROUP BY device_id
HAVING peak_load >= 10
