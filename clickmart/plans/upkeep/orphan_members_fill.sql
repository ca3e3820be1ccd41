SELECT 'dim_product' AS dimension, product_id AS key_value, count(*) AS facts
FROM wh_fact_view ANTI JOIN wh_dim_product USING (product_id) GROUP BY ALL
UNION ALL SELECT 'dim_store', store_id, count(*)
FROM wh_fact_view ANTI JOIN wh_dim_store USING (store_id) GROUP BY ALL
UNION ALL SELECT 'dim_user', user_id, count(*)
FROM wh_fact_view ANTI JOIN wh_dim_user USING (user_id) GROUP BY ALL
UNION ALL SELECT 'dim_device', device_id, count(*)
FROM wh_fact_view ANTI JOIN wh_dim_device USING (device_id) GROUP BY ALL
UNION ALL SELECT 'dim_date', date_id, count(*)
FROM wh_fact_view ANTI JOIN wh_dim_date USING (date_id) WHERE date_id IS NOT NULL GROUP BY ALL
