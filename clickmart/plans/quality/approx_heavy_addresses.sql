SELECT ip, count(*) AS approx_events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM raw_events
WHERE ip != ''
GROUP BY ip
QUALIFY approx_events >= 0.002 * total_events
