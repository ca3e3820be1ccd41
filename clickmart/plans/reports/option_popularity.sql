WITH choices AS (
    SELECT DISTINCT event, product_id, collection,
        lower(trim(chosen.option_label, ' ')) AS option_label,
        lower(trim(chosen.value_label, ' ')) AS value_label
    FROM (
        SELECT *, unnest(option) AS chosen
        FROM (SELECT row_number() OVER () AS event, * FROM raw_events)
    )
)
SELECT product_id, option_label, value_label, count(*) AS events,
    count(*) FILTER (collection = 'purchase') AS purchases,
    count(*) / sum(count(*)) OVER (PARTITION BY product_id, option_label) AS share
FROM choices
WHERE product_id != '' AND option_label != '' AND value_label != ''
GROUP BY 1, 2, 3
