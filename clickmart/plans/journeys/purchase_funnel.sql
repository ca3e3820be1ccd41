-- uses: device_events
WITH viewed AS (
    SELECT device_id, product_id, min(micros) AS viewed_at
    FROM device_events
    WHERE collection = 'product_view' AND product_id != ''
    GROUP BY ALL
), carted AS (
    SELECT *, (
        SELECT min(micros) FROM device_events e
        WHERE e.device_id = v.device_id AND e.product_id = v.product_id
            AND collection = 'cart_add' AND micros >= viewed_at
    ) AS carted_at
    FROM viewed v
), bought AS (
    SELECT *, (
        SELECT min(micros) FROM device_events e
        WHERE e.device_id = c.device_id AND e.product_id = c.product_id
            AND collection = 'purchase' AND micros >= carted_at
    ) AS bought_at
    FROM carted c
)
SELECT product_id, count(*) AS viewed, count(carted_at) AS carted, count(bought_at) AS purchased,
    avg(bought_at - viewed_at) / 1e6 AS mean_seconds_to_purchase
FROM bought
GROUP BY ALL
