WITH texts AS (
    SELECT api_version AS version, * EXCLUDE (time_stamp, recommendation, option) FROM raw_events
)
SELECT version AS api_version, field, count(*) AS events,
    count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (value = '') AS empty_values,
    count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM texts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (version))))
GROUP BY ALL
