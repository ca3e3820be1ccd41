-- The events of the local topic, with their times and positions.
-- uses: view_messages AS messages, decoded_messages AS sent_events, timed_events
SELECT * FROM timed_events
