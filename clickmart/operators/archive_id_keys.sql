-- Each id field of each archived event, with its key.
-- uses: archive_ids AS raw_ids, id_keys
SELECT field, ids.raw_id, IF(field = '_id', hashed, key_value) AS key_value
FROM raw_ids ids JOIN id_keys ON ids.raw_id IS NOT DISTINCT FROM id_keys.raw_id
