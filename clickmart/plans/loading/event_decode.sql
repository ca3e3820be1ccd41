-- uses: view_messages AS messages, decoded_messages
SELECT * EXCLUDE (sent_time) FROM decoded_messages
