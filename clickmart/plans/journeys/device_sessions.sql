-- uses: archive_events, session_events
SELECT device_id, session_number, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS events, count(DISTINCT nullif(product_id, '')) AS products,
    count(*) FILTER (collection = 'purchase') > 0 AS purchased
FROM session_events
GROUP BY ALL
