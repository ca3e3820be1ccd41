-- uses: topic_events
WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(back) AS window_start,
        product_id, count(*) AS views
    FROM topic_events, range(0, 60, 15) AS starts (back)
    WHERE collection = 'product_view' AND event_time IS NOT NULL AND product_id != ''
    GROUP BY ALL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY views DESC, product_id))::INTEGER
        AS position,
    product_id, views
FROM counts
QUALIFY position <= 3
