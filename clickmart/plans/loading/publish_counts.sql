SELECT count(*) FILTER (size <= 8192) AS success_count, count(*) FILTER (size > 8192) AS fail_count,
    coalesce(sum(size) FILTER (size <= 8192), 0)::BIGINT AS sent_bytes
FROM (SELECT coalesce(octet_length(msg_value), 4) AS size FROM source_messages)
