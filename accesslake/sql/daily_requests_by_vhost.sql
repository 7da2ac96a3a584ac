-- Requests, bytes and server errors per UTC day and virtual host text.
SELECT CAST(a.request_time AS DATE) AS request_date, v.value AS virtual_host, count(*) AS requests,
       sum(a.size) AS bytes, count(*) FILTER (WHERE a.status BETWEEN 500 AND 599) AS server_errors
FROM access_log a LEFT JOIN entities v ON v.id = a.virtual_host AND v.type = 'virtual_host'
GROUP BY 1, 2
