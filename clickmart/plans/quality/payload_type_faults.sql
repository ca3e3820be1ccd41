-- uses: view_messages AS messages, decoded_messages
SELECT sent_time::DATE AS msg_date, name AS field, count(*) AS sent,
    count(*) FILTER (
        CASE name
            WHEN 'time_stamp' THEN time_stamp IS NULL
            WHEN 'recommendation' THEN recommendation IS NULL
            ELSE option IS NULL
        END
    ) AS lost
FROM message_members JOIN decoded_messages USING (msg_partition, msg_offset)
WHERE name IN ('time_stamp', 'recommendation', 'option') AND json_type(value) != 'NULL'
GROUP BY ALL
