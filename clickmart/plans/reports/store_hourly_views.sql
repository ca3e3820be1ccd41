-- uses: timed_facts
SELECT store_id, date_trunc('hour', event_time) AS hour_start, store_name, count(*) AS views,
    count(DISTINCT device_id) FILTER (device_id NOT IN (42, 142593372)) AS devices,
    count(DISTINCT user_id) FILTER (user_id NOT IN (42, 142593372)) AS users,
    count(DISTINCT product_id) FILTER (product_id NOT IN (42, 142593372)) AS products
FROM timed_facts LEFT JOIN store_catalog USING (store_id)
GROUP BY ALL
