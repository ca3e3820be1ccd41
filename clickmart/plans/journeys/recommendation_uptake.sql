-- uses: device_events
WITH views AS (
    SELECT recommendation,
        CASE lower(trim(show_recommendation, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END
            AS shown,
        EXISTS (
            FROM device_events cart
            WHERE cart.device_id = seen.device_id AND cart.product_id = seen.product_id
                AND cart.collection = 'cart_add'
                AND cart.micros - seen.micros BETWEEN 0 AND 1800000000
        ) AS carted
    FROM device_events seen
    WHERE collection = 'product_view' AND product_id != ''
)
SELECT shown, recommendation, count(*) AS views, count(*) FILTER (carted) AS converted,
    converted / count(*) AS conversion_rate
FROM views
GROUP BY shown, recommendation
