-- uses: archive_id_keys
SELECT DISTINCT * FROM archive_id_keys WHERE field != '_id'
