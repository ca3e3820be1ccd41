-- uses: relayed_messages AS messages, decoded_messages AS sent_events, timed_events, facts
SELECT date_id, store_id, count(*) AS views, count(DISTINCT product_id) AS products,
    count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices
FROM facts
GROUP BY ALL
