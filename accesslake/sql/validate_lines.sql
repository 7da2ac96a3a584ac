-- Per distinct line_no of a parsable line: whether the store can take it and the first reject code.
-- Written for DuckDB (RE2 syntax); quoted bodies are decoded token by token to bytes.
WITH lines AS (
  SELECT DISTINCT ON (line_no) line_no, line
  FROM log_lines
  WHERE regexp_matches(line, '\S')
),
m AS (
  SELECT line_no,
    regexp_extract(line,
      '^\s*(\S+)\s+(\S+)\s+(\d+)\s*([A-Z]+)\s*"((?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)"\s*"((?:\?(?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)?)"\s*(\S+)\s+(\d+)\s+(\d+)\s+(\d+)\s*"((?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)"\s*"((?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)"\s*"((?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)"',
      ['vh', 'ip', 't', 'method', 'path', 'q', 'proto', 'status', 'size', 'dur', 'ref', 'agent', 'ct']) AS g,
    regexp_matches(line,
      '^\s*(\S+)\s+(\S+)\s+(\d+)\s*([A-Z]+)\s*"((?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)"\s*"((?:\?(?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)?)"\s*(\S+)\s+(\d+)\s+(\d+)\s+(\d+)\s*"((?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)"\s*"((?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)"\s*"((?:[^\\"]|\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\])*)"') AS ok
  FROM lines
),
n AS (
  SELECT line_no, g,
    TRY_CAST(g.t AS HUGEINT) AS t, TRY_CAST(g.status AS HUGEINT) AS status,
    TRY_CAST(g.size AS HUGEINT) AS size, TRY_CAST(g.dur AS HUGEINT) AS dur
  FROM m WHERE ok
),
parsed AS (
  SELECT * FROM n
  WHERE t IS NOT NULL AND t <= 18446744073709551615 AND status IS NOT NULL AND status <= 65535
    AND size IS NOT NULL AND size <= 18446744073709551615 AND dur IS NOT NULL AND dur <= 18446744073709551615
),
bodies AS (
  SELECT line_no, g, t, status, size, dur, b.k, b.body
  FROM parsed,
  LATERAL (SELECT unnest(['path', 'q', 'ref', 'agent', 'ct']) AS k,
                  unnest([g.path, CASE WHEN g.q = '' THEN NULL ELSE substr(g.q, 2) END,
                          CASE WHEN g.ref = '-' THEN NULL ELSE g.ref END,
                          CASE WHEN g.agent = '-' THEN NULL ELSE g.agent END,
                          CASE WHEN g.ct = '-' THEN NULL ELSE g.ct END]) AS body) b
),
decoded AS (
  SELECT line_no, k,
    unhex(array_to_string(list_transform(
      regexp_extract_all(body, '\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\]|[^\\]+'),
      lambda x: CASE WHEN starts_with(x, chr(92) || 'x') THEN lpad(substr(x, 3), 2, '0')
                WHEN x = chr(92) || 'b' THEN '08' WHEN x = chr(92) || 'f' THEN '0C'
                WHEN x = chr(92) || 'n' THEN '0A' WHEN x = chr(92) || 'r' THEN '0D'
                WHEN x = chr(92) || 't' THEN '09' WHEN x = chr(92) || 'v' THEN '0B'
                WHEN x = chr(92) || '"' THEN '22' WHEN x = chr(92) || chr(92) THEN '5C'
                ELSE hex(x) END), '')) AS bytes
  FROM bodies WHERE body IS NOT NULL
),
text_bad AS (
  SELECT line_no, bool_or(TRY(decode(bytes)) IS NULL OR contains(hex(bytes), '00') AND
         regexp_matches(hex(bytes), '^(..)*00')) AS bad
  FROM decoded GROUP BY line_no
)
SELECT line_no, error IS NULL AS insertable, error FROM (
SELECT p.line_no,
  CASE
    WHEN coalesce(tb.bad, false) OR contains(p.g.vh, chr(0)) THEN 'invalid_text'
    WHEN NOT (regexp_matches(p.g.ip, '^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[1-9][0-9]|0{0,2}[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[1-9][0-9]|0{0,2}[0-9])(/(3[0-2]|[12]?[0-9]))?$')
              OR (contains(p.g.ip, ':') AND regexp_matches(p.g.ip, '^[^/]*(/(12[0-8]|1[01][0-9]|[1-9]?[0-9]))?$') AND (
                    -- groups of the address; a dotted IPv4 tail stands for two groups
                    list_count(string_split(split_part(p.g.ip, '/', 1), '::')) <= 2
                    AND list_bool_and(list_transform(
                          list_filter(string_split(replace(split_part(p.g.ip, '/', 1), '::', ':'), ':'), lambda x: x <> ''),
                          lambda x: regexp_matches(x, '^[0-9A-Fa-f]{1,4}$')
                                    OR regexp_matches(x, '^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[1-9][0-9]|0{0,2}[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[1-9][0-9]|0{0,2}[0-9])$')))
                    AND NOT regexp_matches(split_part(p.g.ip, '/', 1), '\.[^:]*:|^:[^:]|[^:]:$|:::')
                    AND (CASE WHEN contains(split_part(p.g.ip, '/', 1), '::')
                              THEN list_count(list_filter(string_split(replace(split_part(p.g.ip, '/', 1), '::', ':'), ':'), lambda x: x <> ''))
                                   + CASE WHEN contains(split_part(p.g.ip, '/', 1), '.') THEN 1 ELSE 0 END <= 7
                              ELSE list_count(string_split(split_part(p.g.ip, '/', 1), ':'))
                                   + CASE WHEN contains(split_part(p.g.ip, '/', 1), '.') THEN 1 ELSE 0 END = 8
                                   AND NOT contains(split_part(p.g.ip, '/', 1), '::') END))))
      THEN 'invalid_ip'
    WHEN p.t > 9223372036854775807 THEN 'time_out_of_range'
    WHEN p.g.method NOT IN ('GET', 'HEAD', 'OPTIONS', 'TRACE', 'PUT', 'DELETE', 'POST', 'PATCH', 'CONNECT', 'PROPFIND') THEN 'invalid_method'
    WHEN p.g.proto NOT IN ('HTTP/1.0', 'HTTP/1.1', 'HTTP/1.2', 'HTTP/1.3', 'HTTP/2.0', 'HTTPS/3.0') THEN 'invalid_protocol'
    WHEN p.status > 32767 THEN 'status_out_of_range'
    WHEN p.size > 9223372036854775807 THEN 'size_out_of_range'
    WHEN p.dur > 9223372036854775807 THEN 'duration_out_of_range'
  END AS error
FROM parsed p LEFT JOIN text_bad tb USING (line_no)
)
