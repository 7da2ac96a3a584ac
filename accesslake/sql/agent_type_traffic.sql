-- Requests and bytes per agent_type of the agent entry's detail (NULL when not a JSON string field).
SELECT CASE WHEN json_valid(u.detail) AND json_type(u.detail) = 'OBJECT'
                 AND json_type(u.detail, '$.agent_type') = 'VARCHAR'
            THEN json_extract_string(u.detail, '$.agent_type') END AS agent_type,
       count(*) AS requests, sum(a.size) AS bytes
FROM access_log a LEFT JOIN entities u ON u.id = a.user_agent AND u.type = 'user_agent'
GROUP BY 1
