-- uses: ruled_agents
SELECT request_id, rule_id, IF(user_agent IS NULL, NULL, coalesce(family, 'Other')) AS family
FROM client_requests LEFT JOIN ruled_agents USING (user_agent)
