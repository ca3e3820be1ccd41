-- uses: shared_audiences
SELECT product_id AS product_a, other_id AS product_b,
    shared / (audience + other_audience - shared) AS jaccard
FROM shared_audiences
WHERE product_id < other_id AND least(audience, other_audience) >= 5 AND jaccard >= 0.3
