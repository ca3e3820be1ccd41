-- The rows of timed_events with warehouse keys in place of their ids.
-- uses: event_ids AS raw_ids, id_keys
SELECT v.hashed AS view_id, p.key_value AS product_id, d.key_value AS device_id,
    strftime(event_time, '%Y%m%d')::INTEGER AS date_id,
    s.key_value AS store_id, u.key_value AS user_id,
    e.device_id AS raw_device_id, e.* EXCLUDE (product_id, device_id, store_id)
FROM named_events e
JOIN id_keys v ON v.raw_id = e.event_name
JOIN id_keys p ON p.raw_id IS NOT DISTINCT FROM e.product_id
JOIN id_keys d ON d.raw_id IS NOT DISTINCT FROM e.device_id
JOIN id_keys s ON s.raw_id IS NOT DISTINCT FROM e.store_id
JOIN id_keys u ON u.raw_id IS NOT DISTINCT FROM e.user_id_db
