-- uses: archive_events, facts
SELECT dimension, key_value, count(*) AS facts
FROM (
    SELECT unnest(['dim_product', 'dim_store', 'dim_user', 'dim_device', 'dim_date']) AS dimension,
        unnest([product_id, store_id, user_id, device_id, date_id]) AS key_value
    FROM facts
)
GROUP BY ALL
