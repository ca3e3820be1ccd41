-- uses: source_messages AS messages, judged_messages
SELECT 'data-output-topic' AS topic, NULL::BLOB AS msg_key, payload
FROM judged_messages
WHERE payload IS NOT NULL
