WITH f AS (
  SELECT path, line_no, line, regexp_full_match(line, '\s*') AS blank,
         list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p FROM device_lines),
v AS (
  SELECT *, len(p) >= 4 AND p[1] <> '' AND regexp_full_match(p[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            AND regexp_full_match(p[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND regexp_full_match(p[4], '[+-]?[0-9]+') AS ok FROM f),
t AS (
  SELECT *, TRY_CAST(CASE WHEN ok THEN p[4] END AS BIGINT) AS t FROM v),
o AS (
  SELECT path, count(*) AS n FROM (SELECT path, t, lag(t) OVER (PARTITION BY path ORDER BY line_no) AS before FROM t WHERE ok)
  WHERE t < before GROUP BY path)
SELECT t.path, count(*) AS lines, count(*) FILTER (ok) AS readings, count(*) FILTER (NOT ok AND NOT blank) AS bad,
       min(line_no) FILTER (NOT ok AND NOT blank) AS first_bad_line, count(DISTINCT p[1]) FILTER (ok) AS devices,
       min(t) AS first_time, max(t) AS last_time, coalesce(any_value(o.n), 0) AS unordered
FROM t LEFT JOIN o ON t.path = o.path GROUP BY t.path
