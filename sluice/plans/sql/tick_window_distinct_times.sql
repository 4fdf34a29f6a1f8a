WITH k AS (
  SELECT "partition", "offset", f[1] AS key, (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END) AS t
  FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'ticks') WHERE value IS NOT NULL)
  WHERE len(f) >= 2 AND (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END) IS NOT NULL)
SELECT key, make_timestamp((t // 2000) * 2000 * 1000) AS window_start,
       make_timestamp((t // 2000 + 1) * 2000 * 1000) AS window_end, list_sort(list(DISTINCT t)) AS times
FROM k GROUP BY key, t // 2000
