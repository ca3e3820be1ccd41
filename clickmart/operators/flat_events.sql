-- The rows of timed_events with original_id and option_json. Merging into {} drops null fields.
SELECT * EXCLUDE (_id, time_stamp, micros, option),
    _id AS original_id,
    to_json([json_merge_patch('{}', to_json(o)) FOR o IN option])::VARCHAR AS option_json
FROM timed_events
