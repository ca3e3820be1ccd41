WITH RECURSIVE links AS (
    SELECT DISTINCT device_id, nullif(user_id_db, '') AS account
    FROM raw_events
    WHERE device_id != ''
), reached (device_id, other) AS (
    SELECT device_id, device_id FROM links
    UNION
    SELECT reached.device_id, far.device_id
    FROM reached JOIN links near ON near.device_id = other JOIN links far USING (account)
), named AS (
    SELECT device_id, min(other) AS visitor_id FROM reached GROUP BY ALL
), visitors AS (
    SELECT visitor_id, count(DISTINCT device_id) AS devices, count(DISTINCT account) AS users
    FROM named JOIN links USING (device_id)
    GROUP BY ALL
)
SELECT device_id, visitor_id, devices, users FROM named JOIN visitors USING (visitor_id)
