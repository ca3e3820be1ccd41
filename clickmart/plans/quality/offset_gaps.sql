SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_lost, msg_offset - 1 AS last_lost,
    make_timestamp(epoch_us(lag(msg_time) OVER log)) AS time_before,
    make_timestamp(epoch_us(msg_time)) AS time_after
FROM view_messages
WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY first_lost <= last_lost
