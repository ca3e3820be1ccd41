-- uses: archive_events, flat_events
SELECT * EXCLUDE (original_id, event_time, option_json), original_id, event_time, option_json
FROM flat_events
