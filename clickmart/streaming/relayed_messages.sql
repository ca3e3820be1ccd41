-- The messages of the external topic that the relay forwards.
SELECT * FROM source_messages WHERE TRY(decode(msg_value)) IS NOT NULL
