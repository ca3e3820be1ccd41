-- Each id field of each archived event.
SELECT unnest(['_id', 'product_id', 'store_id', 'user_id_db', 'device_id']) AS field,
    unnest([_id, product_id, store_id, user_id_db, device_id]) AS raw_id
FROM raw_events
