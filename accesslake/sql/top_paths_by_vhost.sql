-- Ten most requested paths per virtual host (ties: path in byte order).
WITH c AS (
  SELECT v.value AS virtual_host, p.value AS path, count(*) AS requests
  FROM access_log a
  JOIN entities v ON v.id = a.virtual_host AND v.type = 'virtual_host'
  JOIN entities p ON p.id = a.path AND p.type = 'path'
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY virtual_host ORDER BY requests DESC, path COLLATE "binary" ASC) AS rank FROM c
)
SELECT virtual_host, CAST(rank AS INTEGER) AS rank, path, requests FROM r WHERE rank <= 10
