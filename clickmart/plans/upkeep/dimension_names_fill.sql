-- uses: catalog_ids AS raw_ids, id_keys
WITH kept (dimension, key_value, stored_name) AS (
    SELECT 'dim_product', product_id, max(product_name) FROM wh_dim_product GROUP BY ALL
    UNION ALL SELECT 'dim_store', store_id, max(store_name) FROM wh_dim_store GROUP BY ALL
), listed (dimension, key_value, listed_name) AS (
    SELECT 'dim_product', key_value, last(product_name ORDER BY updated_at, product_name)
    FROM product_catalog JOIN id_keys ON raw_id = product_id
    WHERE product_name IS NOT NULL
    GROUP BY ALL
    UNION ALL SELECT 'dim_store', store_id, store_name FROM store_catalog
)
SELECT dimension, key_value, coalesce(listed_name, stored_name) AS name,
    listed_name IS NOT NULL AS from_catalog
FROM kept LEFT JOIN listed USING (dimension, key_value)
