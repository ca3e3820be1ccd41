WITH referred AS (
    SELECT date_id, device_id,
        regexp_replace(
            lower(regexp_extract(referrer_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1)),
            '^www\.', ''
        ) AS host
    FROM wh_fact_view
    WHERE date_id IS NOT NULL
)
SELECT date_id,
    (row_number() OVER (PARTITION BY date_id ORDER BY count(*) DESC, host))::INTEGER AS position,
    host, count(*) AS views, count(DISTINCT device_id) AS devices
FROM referred
WHERE host != '' AND host NOT IN (
    SELECT regexp_replace(lower(host), '^www\.', '') FROM store_catalog WHERE host IS NOT NULL
)
GROUP BY date_id, host
QUALIFY position <= 5
