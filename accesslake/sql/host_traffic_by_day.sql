-- Requests and bytes per logging host text and UTC day.
SELECT h.value AS hostname, CAST(a.request_time AS DATE) AS request_date, count(*) AS requests, sum(a.size) AS bytes
FROM access_log a LEFT JOIN entities h ON h.id = a.hostname AND h.type = 'host'
GROUP BY 1, 2
