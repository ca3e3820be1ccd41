WITH stores AS (
    SELECT store_id, coalesce(country, 'unknown') AS country, count(*) AS views
    FROM wh_fact_view LEFT JOIN store_catalog USING (store_id)
    GROUP BY ALL
), countries AS (
    SELECT country, sum(views)::BIGINT AS country_views,
        (rank() OVER (ORDER BY sum(views) DESC))::INTEGER AS country_rank
    FROM stores
    GROUP BY country
)
SELECT store_id, country, views, country_views, views / country_views AS share,
    (rank() OVER (PARTITION BY country ORDER BY views DESC))::INTEGER AS store_rank, country_rank
FROM stores JOIN countries USING (country)
