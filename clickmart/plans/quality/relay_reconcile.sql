SELECT sha256(msg_value) AS payload_sha256,
    count(*) FILTER (in_source) AS source_copies, count(*) FILTER (NOT in_source) AS local_copies,
    CASE
        WHEN source_copies = 0 THEN 'not_in_source'
        WHEN local_copies < source_copies THEN 'missing'
        WHEN local_copies > source_copies THEN 'duplicated'
        ELSE 'ok'
    END AS status
FROM (
    SELECT msg_value, true AS in_source FROM source_messages
    UNION ALL SELECT msg_value, false FROM view_messages
)
WHERE TRY(decode(msg_value)) IS NOT NULL
GROUP BY msg_value
