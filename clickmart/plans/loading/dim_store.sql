-- uses: archive_events, keyed_events
SELECT DISTINCT store_id, NULL::VARCHAR AS store_name FROM keyed_events
