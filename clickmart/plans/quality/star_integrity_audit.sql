WITH dimensions AS (
    SELECT ['dim_product', 'dim_store', 'dim_user', 'dim_device', 'dim_date'] AS names
), used AS (
    SELECT dimension, key_value, count(*) AS facts
    FROM (
        SELECT unnest(names) AS dimension,
            unnest([product_id, store_id, user_id, device_id, date_id]) AS key_value
        FROM wh_fact_view, dimensions
    )
    GROUP BY ALL
), kept (dimension, key_value, copies) AS (
    SELECT 'dim_product', product_id, count(*) FROM wh_dim_product GROUP BY ALL
    UNION ALL SELECT 'dim_store', store_id, count(*) FROM wh_dim_store GROUP BY ALL
    UNION ALL SELECT 'dim_user', user_id, count(*) FROM wh_dim_user GROUP BY ALL
    UNION ALL SELECT 'dim_device', device_id, count(*) FROM wh_dim_device GROUP BY ALL
    UNION ALL SELECT 'dim_date', date_id, count(*) FROM wh_dim_date GROUP BY ALL
)
SELECT dimension,
    coalesce(sum(copies), 0)::BIGINT AS dimension_rows,
    count(key_value) FILTER (copies > 0) AS distinct_keys,
    count(key_value) FILTER (copies > 1) AS repeated_keys,
    count(key_value) FILTER (facts IS NULL) AS unused_keys,
    coalesce(sum(facts) FILTER (key_value IS NULL), 0)::BIGINT AS null_key_facts,
    coalesce(sum(facts) FILTER (key_value IS NOT NULL AND copies IS NULL), 0)::BIGINT
        AS orphan_facts,
    count(key_value) FILTER (copies IS NULL) AS orphan_keys
FROM (SELECT unnest(names) AS dimension FROM dimensions)
LEFT JOIN (FROM kept FULL JOIN used USING (dimension, key_value)) USING (dimension)
GROUP BY ALL
