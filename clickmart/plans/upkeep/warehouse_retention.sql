WITH remaining AS (
    SELECT * FROM wh_fact_view WHERE date_id IS NULL OR date_id >= 20240219
)
SELECT 'fact_view' AS table_name, date_id AS key_value, count(*) AS stored_rows, count(*) AS views
FROM remaining GROUP BY ALL
UNION ALL
SELECT 'view_history', date_id, count(DISTINCT (store_id, product_id)), count(*)
FROM wh_fact_view WHERE date_id < 20240219 GROUP BY ALL
UNION ALL
SELECT 'dim_user', user_id, count(*), NULL
FROM wh_dim_user SEMI JOIN remaining USING (user_id) GROUP BY user_id
UNION ALL
SELECT 'dim_device', device_id, count(*), NULL
FROM wh_dim_device SEMI JOIN remaining USING (device_id) GROUP BY device_id
