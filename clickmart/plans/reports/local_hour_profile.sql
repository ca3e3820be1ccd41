-- A local time is usable if writing out what it parses to gives the same text.
WITH clocks AS (
    SELECT store_id, try_strptime(local_time, '%Y-%m-%d %H:%M:%S') AS parsed,
        CASE WHEN parsed::VARCHAR = local_time AND year(parsed) >= 1 THEN parsed END AS clock
    FROM raw_events
)
SELECT store_id, (dayofweek(clock) + 1)::INTEGER AS day_of_week, hour(clock)::INTEGER AS local_hour,
    count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM clocks
GROUP BY 1, 2, 3
