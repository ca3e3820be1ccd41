-- uses: source_messages AS messages, judged_messages
SELECT msg_partition, msg_offset, outcome FROM judged_messages
