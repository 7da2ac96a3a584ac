-- Fact rows before midnight of 2026-04-16 minus 61 days.
SELECT hostname, virtual_host, remoteip, request_time, method, protocol, path, query_string, status, size,
       duration_us, referrer, user_agent, content_type
FROM access_log WHERE request_time < TIMESTAMP '2026-02-14 00:00:00'
