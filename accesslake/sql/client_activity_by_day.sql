-- Per UTC day and client address: requests, distinct paths, first and last request.
SELECT CAST(request_time AS DATE) AS request_date, remoteip, count(*) AS requests,
       count(DISTINCT path) AS distinct_paths, min(request_time) AS first_request, max(request_time) AS last_request
FROM access_log GROUP BY 1, 2
