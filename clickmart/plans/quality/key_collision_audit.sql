-- uses: archive_id_keys
SELECT field, key_value, count(DISTINCT [raw_id]) AS raw_ids, count(*) AS events,
    min(raw_id) AS least_raw_id, max(raw_id) AS greatest_raw_id, bool_or(raw_id IS NULL) AS has_null
FROM archive_id_keys
WHERE field != '_id' OR raw_id IS NOT NULL
GROUP BY field, key_value
HAVING raw_ids > 1
