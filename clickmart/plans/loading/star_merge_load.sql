-- uses: topic_events, facts
WITH tables AS (
    SELECT ['dim_product', 'dim_store', 'dim_user', 'dim_device', 'dim_date', 'fact_view'] AS names
), offered AS (
    SELECT unnest(names) AS name,
        unnest([product_id, store_id, user_id, device_id, date_id, view_id]) AS key_value
    FROM facts, tables
), kept (name, key_value) AS (
    SELECT 'dim_product', product_id FROM wh_dim_product
    UNION ALL SELECT 'dim_store', store_id FROM wh_dim_store
    UNION ALL SELECT 'dim_user', user_id FROM wh_dim_user
    UNION ALL SELECT 'dim_device', device_id FROM wh_dim_device
    UNION ALL SELECT 'dim_date', date_id FROM wh_dim_date
    UNION ALL SELECT 'fact_view', view_id FROM wh_fact_view
), inserted AS (
    (SELECT * FROM offered WHERE name != 'fact_view' EXCEPT SELECT * FROM kept)
    UNION ALL SELECT * FROM offered WHERE name = 'fact_view'
), counted AS (
    SELECT table_name,
        (SELECT count(*) FROM kept WHERE name = table_name) AS rows_before,
        (SELECT count(*) FROM inserted WHERE name = table_name) AS rows_inserted,
        (SELECT sum(key_value) FROM inserted WHERE name = table_name) AS key_sum
    FROM (SELECT unnest(names) AS table_name FROM tables)
)
SELECT table_name, rows_before, rows_inserted, rows_before + rows_inserted AS rows_after,
    coalesce(key_sum, 0)::BIGINT AS inserted_key_sum
FROM counted
