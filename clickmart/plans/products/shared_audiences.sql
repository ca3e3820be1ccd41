-- For each two products that a device viewed, their shared devices and their audience sizes.
WITH seen AS (
    SELECT device_id, product_id, count(*) OVER (PARTITION BY product_id) AS audience
    FROM raw_events
    WHERE collection = 'product_view' AND device_id != '' AND product_id != ''
    GROUP BY device_id, product_id
)
SELECT a.product_id, b.product_id AS other_id, a.audience, b.audience AS other_audience,
    count(*) AS shared
FROM seen a JOIN seen b USING (device_id)
WHERE a.product_id != b.product_id
GROUP BY ALL
