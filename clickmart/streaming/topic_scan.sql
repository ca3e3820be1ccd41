-- uses: view_messages AS messages, judged_messages
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, last_offset - first_offset + 1 - count(*) AS lost_offsets,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(sent_time) AS first_time, max(sent_time) AS last_time
FROM judged_messages
GROUP BY msg_partition
