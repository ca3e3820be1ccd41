-- uses: device_events
WITH touches AS (
    SELECT device_id, micros, lower(trim(utm_source, ' ')) AS source,
        nullif(lower(trim(utm_medium, ' ')), '') AS medium
    FROM device_events
    WHERE source != ''
), sales AS (
    SELECT row_number() OVER () AS sale, device_id, micros
    FROM device_events
    WHERE collection = 'purchase'
), credited AS (
    SELECT sales.device_id, source, medium
    FROM sales LEFT JOIN touches ON touches.device_id = sales.device_id
        AND sales.micros - touches.micros BETWEEN 0 AND 604800000000
    QUALIFY row_number() OVER (
        PARTITION BY sale ORDER BY touches.micros DESC, source DESC, medium DESC
    ) = 1
)
SELECT source AS utm_source, medium AS utm_medium, count(*) AS purchases,
    count(DISTINCT device_id) AS devices, count(*) / sum(count(*)) OVER () AS share
FROM credited
GROUP BY source, medium
