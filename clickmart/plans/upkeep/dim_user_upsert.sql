-- uses: topic_events, keyed_events
WITH kept AS (
    SELECT user_id, max(nullif(email_address, '')) AS previous_email, true AS is_stored
    FROM wh_dim_user
    GROUP BY user_id
), seen AS (
    SELECT user_id::BIGINT AS user_id,
        last(email_address ORDER BY event_time NULLS FIRST, email_address)
            FILTER (email_address != '') AS newest
    FROM keyed_events
    WHERE user_id_db != ''
    GROUP BY ALL
)
SELECT user_id, coalesce(newest, previous_email) AS email_address, previous_email,
    CASE
        WHEN is_stored IS NULL THEN 'insert'
        WHEN email_address IS DISTINCT FROM previous_email THEN 'update'
        ELSE 'keep'
    END AS action
FROM kept FULL JOIN seen USING (user_id)
