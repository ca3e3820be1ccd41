-- The archived events that have a device and a time.
-- uses: archive_events
SELECT * FROM archive_events WHERE device_id != '' AND event_time IS NOT NULL
