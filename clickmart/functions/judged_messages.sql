-- The rows of messages, with their payload as text and the outcome of validating it.
SELECT *,
    TRY(decode(msg_value)) AS payload,
    make_timestamp(epoch_us(msg_time)) AS sent_time,
    CASE
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN payload IS NULL THEN 'invalid_utf8'
        WHEN NOT json_valid(payload) THEN 'invalid_json'
        WHEN regexp_full_match(payload, '\s*null\s*') THEN 'json_null'
        ELSE 'accepted'
    END AS outcome
FROM messages
