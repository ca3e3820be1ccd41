SELECT date_id,
    (row_number() OVER (PARTITION BY date_id ORDER BY count(*) DESC, product_id))::INTEGER
        AS position,
    product_id, count(*) AS views, count(DISTINCT device_id) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY date_id) AS share
FROM wh_fact_view
WHERE date_id IS NOT NULL AND product_id NOT IN (42, 142593372)
GROUP BY date_id, product_id
QUALIFY position <= 10
