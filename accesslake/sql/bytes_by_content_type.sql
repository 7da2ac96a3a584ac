-- Requests and bytes per content type text.
SELECT c.value AS content_type, count(*) AS requests, sum(a.size) AS bytes, sum(a.size) / count(*) AS avg_bytes
FROM access_log a LEFT JOIN entities c ON c.id = a.content_type AND c.type = 'content_type'
GROUP BY 1
