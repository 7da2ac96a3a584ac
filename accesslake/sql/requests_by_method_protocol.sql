-- Requests per stored method and protocol.
SELECT method, protocol, count(*) AS requests FROM access_log GROUP BY 1, 2
