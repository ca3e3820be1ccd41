-- The rows of timed_events, with the text that view_id is hashed from.
SELECT *, coalesce(_id, concat_ws('-', ip, event_time::VARCHAR)) AS event_name FROM timed_events
