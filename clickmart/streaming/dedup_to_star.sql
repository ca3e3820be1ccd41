-- uses: first_copies AS sent_events, timed_events, facts
SELECT * FROM facts
