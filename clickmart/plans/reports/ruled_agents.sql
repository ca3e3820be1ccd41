-- Each distinct user agent that a rule matches, with the first such rule and the family it gives.
SELECT user_agent, rule_id,
    replace(coalesce(family, '$1'), '$1', regexp_extract(user_agent, matcher || '()', 1)) AS family
FROM (SELECT DISTINCT user_agent FROM client_requests)
JOIN (SELECT *, IF(ignore_case, '(?i)', '') || pattern AS matcher FROM agent_rules)
    ON regexp_matches(user_agent, matcher)
QUALIFY rule_id = min(rule_id) OVER (PARTITION BY user_agent)
