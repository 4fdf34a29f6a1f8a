WITH k AS (
  SELECT "partition", "offset", f[1] AS key, (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END) AS t
  FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'ticks') WHERE value IS NOT NULL)
  WHERE len(f) >= 2 AND (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END) IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 500 THEN 1 ELSE 0 END AS brk
      FROM k WINDOW w AS (PARTITION BY key ORDER BY t, "partition", "offset")),
s AS (SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY t, "partition", "offset") AS sid FROM g)
SELECT key, make_timestamp(min(t) * 1000) AS session_start, make_timestamp((max(t) + 500) * 1000) AS session_end,
       count(*) AS ticks, list_sort(list(DISTINCT t)) AS times FROM s GROUP BY key, sid
