WITH r AS (
  SELECT *, epoch_ms(ts) AS log_ms FROM (
    SELECT "partition", "offset", ts, (CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END) AS ad_id, f[2] AS dev_id, (CASE WHEN regexp_matches(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END) AS ms, len(f) AS n
    FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
                                             WHERE topic = 'ads') WHERE value IS NOT NULL))
  WHERE n >= 3 AND ad_id IS NOT NULL AND ms IS NOT NULL),
m AS (SELECT *, max(ms) OVER (ORDER BY log_ms, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_prev FROM r),
k AS (SELECT * FROM m WHERE m_prev IS NULL OR NOT (m_prev - 60000 >= (ms // 3600000 + 1) * 3600000 - 1))
SELECT ad_id, make_timestamp((ms // 3600000 + 1) * 3600000 * 1000) AS hour_end, count(*) AS events, count(DISTINCT dev_id) AS devices
FROM k GROUP BY ad_id, ms // 3600000
