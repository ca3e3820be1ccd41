-- uses: archive_events, facts
SELECT * FROM facts
