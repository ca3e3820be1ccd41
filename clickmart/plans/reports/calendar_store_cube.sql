WITH calendar AS (
    SELECT date_id, max(year * 100 + month) AS year_month, max(is_weekend) AS is_weekend
    FROM wh_dim_date
    GROUP BY ALL
)
SELECT grouping(year_month, is_weekend, store_id)::INTEGER AS level, year_month, is_weekend,
    store_id, count(*) AS views, count(DISTINCT device_id) AS devices
FROM wh_fact_view LEFT JOIN calendar USING (date_id)
GROUP BY CUBE (year_month, is_weekend, store_id)
HAVING views > 0
