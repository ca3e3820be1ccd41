-- The decoded local topic without redeliveries. Within one batch, the copy sent first is kept.
-- uses: view_messages AS messages, decoded_messages
SELECT * FROM decoded_messages
QUALIFY coalesce(_id, '') = ''
    OR row_number() OVER (PARTITION BY _id ORDER BY sent_time, msg_offset, msg_partition) = 1
