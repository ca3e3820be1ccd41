WITH sent AS (
    SELECT msg_value, min(epoch_us(msg_time)) AS sent_at
    FROM source_messages
    WHERE TRY(decode(msg_value)) IS NOT NULL
    GROUP BY ALL
), delays AS (
    SELECT sent_at, (min(epoch_us(msg_time)) - sent_at) / 1e6 AS delay
    FROM sent LEFT JOIN view_messages USING (msg_value)
    GROUP BY msg_value, sent_at
)
SELECT date_trunc('hour', make_timestamp(sent_at)) AS hour_start, count(*) AS payloads,
    count(delay) AS delivered, count(*) FILTER (delay > 600) AS slow,
    avg(delay) AS mean_seconds, max(delay) AS max_seconds
FROM delays
GROUP BY ALL
