-- uses: device_events
WITH weeks AS (
    SELECT DISTINCT device_id, date_trunc('week', event_time)::DATE AS week FROM device_events
), cohorts AS (
    SELECT device_id, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY min(week)) AS cohort_devices
    FROM weeks
    GROUP BY device_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_number,
    count(*) AS active_devices, cohort_devices, count(*) / cohort_devices AS retention
FROM weeks JOIN cohorts USING (device_id)
GROUP BY cohort_week, week_number, cohort_devices
