-- The last value of each top-level name, for the rows of messages that hold a JSON object.
-- Of the lenient forms, this knows wholly single-quoted objects and trailing text without a brace.
-- uses: judged_messages
WITH mended AS (
    SELECT msg_partition, msg_offset,
        regexp_extract(
            IF(contains(payload, '"'), payload, replace(payload, '''', '"')), '(?s)^\s*\{.*\}'
        ) AS body
    FROM judged_messages
)
SELECT msg_partition, msg_offset, member.key AS name, arg_max(member.value, member.id) AS value
FROM mended, json_each(IF(json_valid(body), body, '{}')) AS member
GROUP BY ALL
