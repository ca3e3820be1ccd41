-- uses: refusing_devices AS raw_ids, id_keys
SELECT * EXCLUDE (withdrawn) REPLACE (
    IF(withdrawn, 42, device_id) AS device_id, IF(withdrawn, 42, user_id) AS user_id,
    IF(withdrawn, NULL, ip_address) AS ip_address, IF(withdrawn, NULL, referrer_url) AS referrer_url
)
FROM (
    SELECT *, device_id IN (
        SELECT key_value FROM id_keys WHERE key_value NOT IN (42, 142593372)
    ) AS withdrawn
    FROM wh_fact_view
)
