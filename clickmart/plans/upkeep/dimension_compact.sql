WITH stored_row (dimension, key_value, content) AS (
    SELECT 'dim_product', product_id, to_json(t) FROM wh_dim_product t
    UNION ALL SELECT 'dim_store', store_id, to_json(t) FROM wh_dim_store t
    UNION ALL SELECT 'dim_user', user_id, to_json(t) FROM wh_dim_user t
    UNION ALL SELECT 'dim_device', device_id, to_json(t) FROM wh_dim_device t
    UNION ALL SELECT 'dim_date', date_id, to_json(t) FROM wh_dim_date t
)
SELECT dimension, key_value, count(*) AS stored_rows, count(DISTINCT content) AS variants
FROM stored_row
GROUP BY ALL
