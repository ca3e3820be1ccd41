-- uses: archive_id_keys
SELECT 'dim_' || split_part(field, '_', 1) AS dimension, key_value, count(*) AS events
FROM archive_id_keys
WHERE field != '_id' AND raw_id IS NOT NULL
GROUP BY ALL
