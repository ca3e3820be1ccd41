-- uses: archive_events, session_events
WITH paged AS (
    SELECT device_id, session_number, micros, regexp_extract(current_url, '^[^?#]*') AS page,
        bool_or(collection = 'purchase') OVER (PARTITION BY device_id, session_number) AS purchased
    FROM session_events
    QUALIFY page != ''
), trips AS (
    SELECT list(page ORDER BY micros, page) AS pages, bool_or(purchased) AS purchased
    FROM paged
    GROUP BY device_id, session_number
)
SELECT page, count(*) AS sessions,
    count(*) FILTER (page = pages[1]) AS entrances,
    count(*) FILTER (page = pages[-1]) AS exits,
    count(*) FILTER (list_unique(pages) = 1) AS bounces,
    count(*) FILTER (page = pages[1] AND purchased) AS conversions,
    bounces / nullif(entrances, 0) AS bounce_rate, exits / sessions AS exit_rate
FROM (SELECT *, unnest(list_distinct(pages)) AS page FROM trips)
GROUP BY page
