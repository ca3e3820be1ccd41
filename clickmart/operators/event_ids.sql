-- Every text of timed_events that becomes a key.
-- uses: named_events
SELECT unnest([event_name, product_id, store_id, user_id_db, device_id]) AS raw_id
FROM named_events
