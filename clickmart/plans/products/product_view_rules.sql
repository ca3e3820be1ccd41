-- uses: device_events
WITH entries AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY device_id, event_time::DATE) AS basket,
        product_id AS item
    FROM device_events
    WHERE collection = 'product_view' AND product_id != ''
), frequent AS (
    SELECT * FROM entries QUALIFY count(*) OVER (PARTITION BY item) >= 5
), givens AS (
    SELECT *, count(*) OVER (PARTITION BY given_1, given_2) AS given_baskets
    FROM (
        SELECT basket, a.item AS given_1, nullif(b.item, a.item) AS given_2
        FROM frequent a JOIN frequent b USING (basket)
        WHERE a.item <= b.item
    )
    QUALIFY given_baskets >= 5
), rules AS (
    SELECT given_1, given_2, item AS then_product, count(*) AS baskets,
        count(*) / given_baskets AS confidence
    FROM givens JOIN frequent USING (basket)
    WHERE item != given_1 AND item IS DISTINCT FROM given_2
    GROUP BY given_1, given_2, item, given_baskets
)
SELECT *,
    confidence * (SELECT max(basket) FROM entries)
        / (SELECT count(*) FROM entries WHERE item = then_product) AS lift
FROM rules
WHERE baskets >= 5 AND confidence >= 0.25
