-- uses: topic_events, facts
SELECT date_id, store_id, product_id, count(*) AS views, count(is_new) AS new_views,
    max(time_stamp) AS last_time_stamp
FROM (SELECT * FROM wh_fact_view UNION ALL BY NAME SELECT *, true AS is_new FROM facts)
GROUP BY ALL
