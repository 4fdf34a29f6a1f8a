WITH r AS (
  SELECT *, epoch_ms(ts) AS log_ms FROM (
    SELECT "partition", "offset", ts, f[1] AS key, (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END) AS t, len(f) AS n
    FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
                                             WHERE topic = 'ticks') WHERE value IS NOT NULL))
  WHERE n >= 2 AND t IS NOT NULL),
m AS (SELECT *, max(t) OVER (ORDER BY log_ms, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_prev FROM r),
k AS (SELECT * FROM m WHERE m_prev IS NULL OR NOT (m_prev - 1000 >= (t // 2000 + 1) * 2000 - 1))
SELECT key, make_timestamp((t // 2000) * 2000 * 1000) AS window_start, make_timestamp((t // 2000 + 1) * 2000 * 1000) AS window_end,
       list_sort(list(DISTINCT t)) AS times FROM k GROUP BY key, t // 2000
