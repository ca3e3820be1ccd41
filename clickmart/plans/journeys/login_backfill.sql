-- uses: device_events
WITH sign_ins AS (
    SELECT device_id, micros, max(user_id_db) AS account
    FROM device_events
    WHERE user_id_db != ''
    GROUP BY ALL
)
SELECT _id AS original_id, e.device_id, event_time,
    coalesce(nullif(user_id_db, ''), earlier.account, later.account) AS resolved_user,
    CASE
        WHEN user_id_db != '' THEN 'own'
        WHEN earlier.account IS NOT NULL THEN 'earlier'
        WHEN later.account IS NOT NULL THEN 'later'
        ELSE 'none'
    END AS basis
FROM device_events e
ASOF LEFT JOIN sign_ins earlier ON earlier.device_id = e.device_id AND earlier.micros <= e.micros
ASOF LEFT JOIN sign_ins later ON later.device_id = e.device_id AND later.micros > e.micros
