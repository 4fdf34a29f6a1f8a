WITH k AS (
  SELECT "partition", "offset", f[1] AS key, (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END) AS t
  FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'ticks') WHERE value IS NOT NULL)
  WHERE len(f) >= 2 AND (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END) IS NOT NULL),
w AS (SELECT key, t, (t // 500 - i) * 500 AS ws FROM k, range(0, 4) r(i))
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 2000) * 1000) AS window_end,
       count(*) AS ticks, count(DISTINCT t) AS distinct_times FROM w GROUP BY key, ws
