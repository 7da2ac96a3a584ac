-- NULL count per required fact column.
SELECT column_name, null_rows FROM (
  SELECT count(*) FILTER (WHERE hostname IS NULL) AS hostname, count(*) FILTER (WHERE virtual_host IS NULL) AS virtual_host,
         count(*) FILTER (WHERE remoteip IS NULL) AS remoteip, count(*) FILTER (WHERE request_time IS NULL) AS request_time,
         count(*) FILTER (WHERE method IS NULL) AS method, count(*) FILTER (WHERE protocol IS NULL) AS protocol,
         count(*) FILTER (WHERE path IS NULL) AS path, count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE size IS NULL) AS size, count(*) FILTER (WHERE duration_us IS NULL) AS duration_us
  FROM access_log
) UNPIVOT (null_rows FOR column_name IN (hostname, virtual_host, remoteip, request_time, method, protocol, path, status, size, duration_us))
