-- The path entry '/' (exact match).
SELECT id, type, value, detail FROM entities WHERE type = 'path' AND value = '/'
