WITH traced AS (
    SELECT msg_partition, msg_offset, TRY(decode(msg_value)) AS payload,
        msg_value IN (SELECT msg_value FROM view_messages WHERE msg_value IS NOT NULL) AS arrived,
        count(*) OVER (PARTITION BY msg_value) AS copies
    FROM source_messages
)
SELECT DISTINCT payload
FROM traced
WHERE payload IS NOT NULL
QUALIFY NOT arrived AND msg_offset
    < max(msg_offset) FILTER (arrived AND copies = 1) OVER (PARTITION BY msg_partition)
