-- uses: archive_events
SELECT _id AS original_id, event_time, event_time::DATE AS full_date,
    hour(event_time)::INTEGER AS hour, day(event_time)::INTEGER AS day,
    month(event_time)::INTEGER AS month, year(event_time)::INTEGER AS year,
    isodow(event_time) >= 6 AS is_weekend, (dayofweek(event_time) + 1)::INTEGER AS day_of_week,
    strftime(event_time, '%Y%m%d')::INTEGER AS date_id,
    (micros - (micros % 1000000 + 1000000) % 1000000) // 1000 AS time_stamp
FROM archive_events
