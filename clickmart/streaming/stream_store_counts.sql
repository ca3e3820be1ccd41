-- uses: topic_events
SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, store_id, count(*) AS events,
    count(*) FILTER (collection = 'cart_add') AS carts,
    count(*) FILTER (collection = 'purchase') AS purchases
FROM topic_events
WHERE event_time IS NOT NULL
GROUP BY ALL
