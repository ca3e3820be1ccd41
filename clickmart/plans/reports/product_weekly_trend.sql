-- uses: timed_facts
WITH daily AS (
    SELECT product_id, event_time::DATE AS view_date, count(*) AS views
    FROM timed_facts
    WHERE product_id NOT IN (42, 142593372)
    GROUP BY ALL
)
SELECT product_id, today.view_date, today.views,
    sum(IF(today.view_date - other.view_date BETWEEN 0 AND 6, other.views, 0))::BIGINT AS views_7d,
    sum(IF(today.view_date - other.view_date BETWEEN 7 AND 13, other.views, 0))::BIGINT
        AS previous_7d,
    (views_7d - previous_7d) / nullif(previous_7d, 0) AS growth
FROM daily today JOIN daily other USING (product_id)
GROUP BY 1, 2, 3
