-- uses: archive_events
WITH tagged AS (
    SELECT event_time::DATE AS event_date, nullif(device_id, '') AS device,
        nullif(lower(trim(utm_source, ' ')), '') AS source,
        nullif(lower(trim(utm_medium, ' ')), '') AS medium,
        micros = min(micros) OVER (PARTITION BY device_id) AS is_first
    FROM archive_events
    WHERE event_time IS NOT NULL
)
SELECT event_date, source AS utm_source, medium AS utm_medium, count(*) AS landings,
    count(DISTINCT device) AS devices, count(DISTINCT device) FILTER (is_first) AS new_devices
FROM tagged
WHERE coalesce(source, medium) IS NOT NULL
GROUP BY ALL
