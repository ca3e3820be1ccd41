-- uses: topic_events
WITH newest AS (
    SELECT product_id, last(category ORDER BY updated_at, category NULLS FIRST) AS listed
    FROM product_catalog
    GROUP BY ALL
)
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(listed, 'unknown') AS category,
    count(*) AS views
FROM topic_events LEFT JOIN newest USING (product_id)
WHERE collection = 'product_view' AND event_time IS NOT NULL
GROUP BY ALL
