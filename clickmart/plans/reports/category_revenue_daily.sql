-- uses: archive_events
WITH sold AS (
    SELECT row_number() OVER () AS sale, product_id, event_time, micros
    FROM archive_events
    WHERE collection = 'purchase' AND event_time IS NOT NULL
), valued AS (
    SELECT event_time::DATE AS event_date, coalesce(category, 'unknown') AS category, list_price
    FROM sold
    LEFT JOIN product_catalog c ON c.product_id = sold.product_id AND epoch_us(updated_at) <= micros
    QUALIFY row_number() OVER (
        PARTITION BY sale ORDER BY updated_at DESC, list_price DESC, c.category DESC
    ) = 1
)
SELECT event_date, category, count(*) AS purchases, count(list_price) AS priced,
    coalesce(sum(list_price), 0)::DECIMAL(20, 2) AS revenue
FROM valued
GROUP BY ALL
