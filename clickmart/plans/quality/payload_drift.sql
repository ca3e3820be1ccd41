-- uses: view_messages AS messages, judged_messages
WITH objects AS (
    SELECT sent_time::DATE AS msg_date, payload, count(*) OVER (PARTITION BY msg_date) AS of_day
    FROM judged_messages
    WHERE outcome = 'accepted' AND regexp_matches(payload, '^\s*\{')
)
SELECT msg_date, field, count(*) AS messages, count(*) / of_day AS share,
    field IN (
        '_id', 'time_stamp', 'ip', 'user_agent', 'resolution', 'user_id_db', 'device_id',
        'api_version', 'store_id', 'local_time', 'show_recommendation', 'current_url',
        'referrer_url', 'email_address', 'recommendation', 'utm_source', 'utm_medium',
        'collection', 'product_id', 'option', 'id'
    ) AS in_schema
FROM (SELECT msg_date, of_day, unnest(list_distinct(json_keys(payload))) AS field FROM objects)
GROUP BY msg_date, field, of_day
