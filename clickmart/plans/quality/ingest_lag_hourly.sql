-- uses: topic_events
WITH lags AS (
    SELECT date_trunc('hour', sent_time) AS hour_start, (epoch_us(sent_time) - micros) / 1e6 AS lag
    FROM topic_events
), hours AS (
    SELECT hour_start, count(*) AS messages, count(lag) AS timed,
        count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 600) AS late,
        list(lag ORDER BY lag) AS sorted
    FROM lags
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), sorted[ceil(timed * 50 / 100)::BIGINT] AS p50_seconds,
    sorted[ceil(timed * 95 / 100)::BIGINT] AS p95_seconds, list_max(sorted) AS max_seconds
FROM hours
