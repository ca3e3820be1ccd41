-- uses: timed_facts
WITH hours AS (
    SELECT store_id, date_trunc('hour', event_time) AS hour_start, count(*) AS views
    FROM timed_facts
    GROUP BY ALL
), wanted AS (
    SELECT *, hour_start - to_hours(back) AS earlier FROM hours, range(1, 169) AS week (back)
)
SELECT wanted.store_id, wanted.hour_start, wanted.views,
    avg(coalesce(hours.views, 0)) AS baseline_mean,
    stddev_pop(coalesce(hours.views, 0)) AS baseline_stddev,
    wanted.views >= 10 AND wanted.views > baseline_mean + 4 * baseline_stddev AS is_spike
FROM wanted LEFT JOIN hours ON hours.store_id = wanted.store_id AND hours.hour_start = earlier
GROUP BY 1, 2, 3
