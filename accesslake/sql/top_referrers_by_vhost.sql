-- Five referrers with the most requests per virtual host, self-referrals left out.
WITH c AS (
  SELECT v.value AS virtual_host, r.value AS referrer, count(*) AS requests
  FROM access_log a
  JOIN entities v ON v.id = a.virtual_host AND v.type = 'virtual_host'
  JOIN entities r ON r.id = a.referrer AND r.type = 'referrer'
  WHERE r.value <> v.value
  GROUP BY 1, 2
), k AS (
  SELECT *, row_number() OVER (PARTITION BY virtual_host ORDER BY requests DESC, referrer COLLATE "binary" ASC) AS rank FROM c
)
SELECT virtual_host, CAST(rank AS INTEGER) AS rank, referrer, requests FROM k WHERE rank <= 5
