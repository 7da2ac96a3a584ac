-- Requests and bytes per virtual host text and hour.
SELECT v.value AS virtual_host, date_trunc('hour', a.request_time) AS hour_start, count(*) AS requests, sum(a.size) AS bytes
FROM access_log a LEFT JOIN entities v ON v.id = a.virtual_host AND v.type = 'virtual_host'
GROUP BY 1, 2
