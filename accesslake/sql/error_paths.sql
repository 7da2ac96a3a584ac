-- Virtual host and path texts with at least one server error, and their error share.
SELECT v.value AS virtual_host, p.value AS path, count(*) AS requests,
       count(*) FILTER (WHERE a.status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE a.status BETWEEN 500 AND 599) / count(*) AS error_share
FROM access_log a
LEFT JOIN entities v ON v.id = a.virtual_host AND v.type = 'virtual_host'
LEFT JOIN entities p ON p.id = a.path AND p.type = 'path'
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE a.status BETWEEN 500 AND 599) > 0
