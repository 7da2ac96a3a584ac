-- Requests per UTC day and status class.
SELECT CAST(request_time AS DATE) AS request_date,
       CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
       count(*) AS requests
FROM access_log GROUP BY 1, 2
