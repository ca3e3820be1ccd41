-- The stored facts that have a time.
SELECT *, make_timestamp(time_stamp * 1000) AS event_time
FROM wh_fact_view
WHERE time_stamp >= -62135596800000 AND time_stamp < 253402300800000
