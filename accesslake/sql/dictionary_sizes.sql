-- Entries per dictionary kind, entries without detail, longest value in characters.
SELECT type, count(*) AS entries, count(*) FILTER (WHERE detail IS NULL) AS null_detail,
       max(length(value))::INTEGER AS max_value_chars
FROM entities GROUP BY type
