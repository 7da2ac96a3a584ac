-- Per id column: fact rows and distinct ids that match no entry of the right kind.
WITH refs AS (
  SELECT 'hostname' AS column_name, 'host' AS type, hostname AS id FROM access_log
  UNION ALL SELECT 'virtual_host', 'virtual_host', virtual_host FROM access_log
  UNION ALL SELECT 'path', 'path', path FROM access_log
  UNION ALL SELECT 'query_string', 'query_string', query_string FROM access_log
  UNION ALL SELECT 'referrer', 'referrer', referrer FROM access_log
  UNION ALL SELECT 'user_agent', 'user_agent', user_agent FROM access_log
  UNION ALL SELECT 'content_type', 'content_type', content_type FROM access_log
), orphans AS (
  SELECT r.* FROM refs r
  WHERE r.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entities e WHERE e.id = r.id AND e.type = r.type)
), names AS (
  SELECT unnest(['hostname', 'virtual_host', 'path', 'query_string', 'referrer', 'user_agent', 'content_type']) AS column_name
)
SELECT n.column_name, coalesce(count(o.id), 0) AS orphan_rows, coalesce(count(DISTINCT o.id), 0) AS orphan_ids
FROM names n LEFT JOIN orphans o USING (column_name) GROUP BY n.column_name
