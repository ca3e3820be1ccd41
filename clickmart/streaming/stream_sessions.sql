-- uses: topic_events, session_events
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS events, count(*) FILTER (collection = 'purchase') AS purchases
FROM session_events
GROUP BY device_id, session_number
