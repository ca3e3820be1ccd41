-- The browser, operating system, type and model of each user_agent of agents.
SELECT user_agent,
    CASE
        WHEN regexp_matches(user_agent, 'Edg/|EdgA/|EdgiOS/') THEN 'Edge'
        WHEN user_agent LIKE '%OPR/%' THEN 'Opera'
        WHEN regexp_matches(user_agent, 'Firefox/|FxiOS/') THEN 'Firefox'
        WHEN user_agent LIKE '%CriOS/%' THEN 'Chrome Mobile'
        WHEN user_agent LIKE '%Chrome/%' THEN IF(mobile, 'Chrome Mobile', 'Chrome')
        WHEN user_agent LIKE '%Safari/%' THEN IF(mobile, 'Mobile Safari', 'Safari')
        ELSE 'Other'
    END AS browser,
    CASE
        WHEN regexp_matches(user_agent, 'iPhone|iPad') THEN 'iOS'
        WHEN user_agent LIKE '%Android%' THEN 'Android'
        WHEN user_agent LIKE '%Windows%' THEN 'Windows'
        WHEN user_agent LIKE '%Macintosh%' THEN 'macOS'
        WHEN user_agent LIKE '%Linux%' THEN 'Linux'
        ELSE 'Other'
    END AS os,
    CASE
        WHEN user_agent LIKE '%iPhone%' THEN 'iPhone'
        WHEN user_agent LIKE '%iPad%' THEN 'iPad'
        ELSE regexp_extract_all(
            user_agent, '(?s)\(Linux; Android .*?; (.*?)( Build/|\) AppleWebKit)', 1
        )[1]
    END AS device_model,
    CASE
        WHEN regexp_matches(user_agent, '[bB][oO][tT]|[sS][pP][iI][dD][eE][rR]') THEN 'bot'
        WHEN user_agent LIKE '%iPad%' OR user_agent LIKE '%Android%' AND NOT mobile THEN 'tablet'
        WHEN user_agent LIKE '%iPhone%' OR mobile THEN 'phone'
        WHEN os != 'Other' THEN 'desktop'
        ELSE 'other'
    END AS device_type
FROM (SELECT DISTINCT user_agent, user_agent LIKE '%Mobile%' AS mobile FROM agents)
WHERE user_agent IS NOT NULL
