-- uses: archive_events, keyed_events
SELECT DISTINCT product_id, NULL::VARCHAR AS product_name FROM keyed_events
