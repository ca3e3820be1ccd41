-- uses: archive_events
SELECT full_date, hour, day(full_date)::INTEGER AS day, month(full_date)::INTEGER AS month,
    year(full_date)::INTEGER AS year, isodow(full_date) >= 6 AS is_weekend,
    strftime(full_date, '%Y%m%d')::INTEGER AS date_id
FROM (
    SELECT event_time::DATE AS full_date, min(hour(event_time))::INTEGER AS hour
    FROM archive_events
    GROUP BY ALL
)
