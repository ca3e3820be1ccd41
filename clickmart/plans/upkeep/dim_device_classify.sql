-- uses: wh_dim_device AS agents, agent_labels
SELECT DISTINCT device_id, user_agent, label.os, label.device_model, label.device_type
FROM wh_dim_device LEFT JOIN agent_labels label USING (user_agent)
