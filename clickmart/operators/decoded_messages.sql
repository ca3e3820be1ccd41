-- The position, time and 21 event fields of each row of messages.
-- uses: message_members
WITH objects AS (
    SELECT msg_partition, msg_offset, to_json(map(list(name), list(value))) AS e
    FROM message_members
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, sent_time,
    e ->> '_id' AS _id,
    CASE WHEN json_type(e, 'time_stamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (e ->> 'time_stamp')::DOUBLE END AS time_stamp,
    e ->> 'ip' AS ip,
    e ->> 'user_agent' AS user_agent,
    e ->> 'resolution' AS resolution,
    e ->> 'user_id_db' AS user_id_db,
    e ->> 'device_id' AS device_id,
    e ->> 'api_version' AS api_version,
    e ->> 'store_id' AS store_id,
    e ->> 'local_time' AS local_time,
    e ->> 'show_recommendation' AS show_recommendation,
    e ->> 'current_url' AS current_url,
    e ->> 'referrer_url' AS referrer_url,
    e ->> 'email_address' AS email_address,
    CASE WHEN json_type(e, 'recommendation') = 'BOOLEAN'
        THEN (e ->> 'recommendation')::BOOLEAN END AS recommendation,
    e ->> 'utm_source' AS utm_source,
    e ->> 'utm_medium' AS utm_medium,
    e ->> 'collection' AS collection,
    e ->> 'product_id' AS product_id,
    CASE WHEN json_type(e, 'option') = 'ARRAY'
        AND list_has_all(['OBJECT', 'NULL'], json_type(e, '$.option[*]'))
        THEN from_json(e -> 'option', '[{
            "option_label": "VARCHAR", "option_id": "VARCHAR",
            "value_label": "VARCHAR", "value_id": "VARCHAR"
        }]') END AS option,
    e ->> 'id' AS id
FROM judged_messages LEFT JOIN objects USING (msg_partition, msg_offset)
