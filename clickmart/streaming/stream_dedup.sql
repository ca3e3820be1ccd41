-- Within one batch, the copy that was sent first is the one that is kept.
-- uses: topic_events
SELECT _id AS original_id, msg_partition, msg_offset, event_time
FROM topic_events
QUALIFY coalesce(_id, '') = ''
    OR row_number() OVER (PARTITION BY _id ORDER BY sent_time, msg_offset, msg_partition) = 1
