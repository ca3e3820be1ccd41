-- The rows of sent_events, with their time in microseconds and as a timestamp; null without one.
SELECT *,
    CASE WHEN time_stamp >= -62135596800000 AND time_stamp < 253402300800000
        THEN floor(time_stamp)::BIGINT * 1000
            + least(((time_stamp - floor(time_stamp)) * 1000)::BIGINT, 999)
    END AS micros,
    make_timestamp(micros) AS event_time
FROM sent_events
