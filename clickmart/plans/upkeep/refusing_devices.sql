-- The raw id of each device whose latest statement on consent is a refusal.
-- uses: topic_events
SELECT device_id AS raw_id
FROM topic_events
JOIN judged_messages USING (msg_partition, msg_offset)
JOIN message_members AS member USING (msg_partition, msg_offset)
WHERE outcome = 'accepted' AND device_id != ''
    AND member.name = 'consent' AND json_type(member.value) = 'BOOLEAN'
GROUP BY device_id
HAVING NOT last(member.value::BOOLEAN ORDER BY event_time NULLS FIRST, member.value::BOOLEAN DESC)
