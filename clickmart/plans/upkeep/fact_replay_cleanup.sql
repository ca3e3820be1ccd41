SELECT *, count(*) AS copies FROM wh_fact_view GROUP BY ALL
