-- The events of the archive, with their times.
-- uses: raw_events AS sent_events, timed_events
SELECT * FROM timed_events
