-- uses: archive_events
SELECT _id AS original_id, event_time, id, device_id, product_id,
    IF(_id != '', count(*) OVER (PARTITION BY _id), 1) AS copies
FROM archive_events
QUALIFY coalesce(_id, '') = ''
    OR row_number() OVER (PARTITION BY _id ORDER BY event_time, id, device_id, product_id) = 1
