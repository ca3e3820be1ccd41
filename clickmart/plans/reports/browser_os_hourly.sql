-- uses: timed_facts, wh_dim_device AS agents, agent_labels
SELECT hour(event_time)::INTEGER AS hour_of_day, coalesce(browser, 'Unknown') AS browser,
    coalesce(os, 'Unknown') AS os, count(*) AS views, count(DISTINCT device_id) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_of_day) AS share
FROM timed_facts
LEFT JOIN (SELECT device_id, max(user_agent) AS user_agent FROM agents GROUP BY ALL)
    USING (device_id)
LEFT JOIN agent_labels USING (user_agent)
GROUP BY 1, 2, 3
