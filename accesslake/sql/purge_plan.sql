-- Expired fact rows per UTC day (cut-off 2026-02-14 00:00:00).
SELECT CAST(request_time AS DATE) AS request_date, count(*) AS rows
FROM access_log WHERE request_time < TIMESTAMP '2026-02-14 00:00:00' GROUP BY 1
