-- uses: shared_audiences
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, other_id))::INTEGER
        AS position,
    other_id AS other_product_id, shared AS shared_devices,
    shared / sqrt(audience * other_audience) AS cosine
FROM shared_audiences
WHERE shared >= 2
QUALIFY position <= 10
