-- uses: ruled_agents
SELECT rule_id, pattern, count(user_agent) AS requests, count(DISTINCT user_agent) AS agents
FROM agent_rules
LEFT JOIN (FROM client_requests JOIN ruled_agents USING (user_agent)) USING (rule_id)
GROUP BY ALL
