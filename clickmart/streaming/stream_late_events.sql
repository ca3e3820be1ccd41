-- uses: topic_events
SELECT msg_partition, msg_offset, event_time,
    max(event_time) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark,
    (epoch_us(high_mark) - micros) / 1e6 AS seconds_behind
FROM topic_events
WHERE event_time <= sent_time + INTERVAL 5 MINUTES
QUALIFY seconds_behind > 600
