-- uses: device_events
WITH visits AS (
    SELECT DISTINCT device_id, event_time::DATE AS visit,
        min(event_time::DATE) OVER (PARTITION BY device_id) AS debut
    FROM device_events
)
SELECT event_date,
    count(DISTINCT device_id) FILTER (visit = event_date) AS devices_1d,
    count(DISTINCT device_id) FILTER (event_date - visit < 7) AS devices_7d,
    count(DISTINCT device_id) AS devices_28d,
    count(DISTINCT device_id) FILTER (debut = event_date) AS new_devices,
    devices_1d / devices_28d AS stickiness
FROM (SELECT DISTINCT visit AS event_date FROM visits)
JOIN visits ON event_date - visit BETWEEN 0 AND 27
GROUP BY event_date
