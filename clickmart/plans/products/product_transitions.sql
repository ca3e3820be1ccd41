-- uses: device_events
WITH steps AS (
    SELECT lag(product_id) OVER timeline AS from_product, product_id AS to_product,
        micros - lag(micros) OVER timeline AS pause
    FROM (
        SELECT DISTINCT device_id, micros, product_id
        FROM device_events
        WHERE collection = 'product_view' AND product_id != ''
    )
    WINDOW timeline AS (PARTITION BY device_id ORDER BY micros, product_id)
)
SELECT from_product, to_product, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS probability
FROM steps
WHERE from_product != to_product AND pause <= 1800000000
GROUP BY from_product, to_product
