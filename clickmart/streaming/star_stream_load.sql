-- uses: topic_events, facts
SELECT * FROM facts
