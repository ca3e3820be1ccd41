-- uses: raw_events AS agents, agent_labels
SELECT _id AS original_id, user_agent, browser
FROM raw_events LEFT JOIN agent_labels USING (user_agent)
