WITH units (name, ticks) AS (
    VALUES ('seconds', 1), ('milliseconds', 1000), ('microseconds', 1000000),
        ('nanoseconds', 1000000000)
)
SELECT _id AS original_id,
    coalesce(name, IF(time_stamp IS NULL OR isnan(time_stamp), 'missing', 'unknown')) AS time_unit,
    make_timestamp((TRY_CAST(floor(time_stamp) AS HUGEINT) // ticks * 1000000)::BIGINT)
        AS repaired_time
FROM raw_events LEFT JOIN units ON time_stamp >= 1e9 * ticks AND time_stamp < 1e10 * ticks
