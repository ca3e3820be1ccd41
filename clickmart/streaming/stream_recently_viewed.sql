-- uses: topic_events
SELECT device_id,
    (row_number() OVER (PARTITION BY device_id ORDER BY max(event_time) DESC, product_id))::INTEGER
        AS position,
    product_id, max(event_time) AS last_viewed
FROM topic_events
WHERE collection = 'product_view' AND event_time IS NOT NULL AND device_id != ''
    AND product_id != ''
GROUP BY device_id, product_id
QUALIFY position <= 5
