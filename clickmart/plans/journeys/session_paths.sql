-- uses: archive_events, session_events
WITH steps AS (
    SELECT device_id, session_number, micros, coalesce(nullif(collection, ''), 'unknown') AS kind
    FROM session_events
    QUALIFY kind IS DISTINCT FROM
        lag(kind) OVER (PARTITION BY device_id, session_number ORDER BY micros, kind)
), paths AS (
    SELECT device_id, string_agg(kind, '>' ORDER BY micros, kind) AS path
    FROM steps
    GROUP BY device_id, session_number
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INTEGER AS position, path,
    count(*) AS sessions, count(DISTINCT device_id) AS devices,
    count(*) / sum(count(*)) OVER () AS share
FROM paths
GROUP BY path
QUALIFY position <= 100
