WITH a AS (
  SELECT "partition", "offset", (CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END) AS ad_id, f[2] AS dev_id, (CASE WHEN regexp_matches(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END) AS ms, len(f) AS n
  FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'ads') WHERE value IS NOT NULL))
SELECT "partition", "offset", ad_id, dev_id, make_timestamp(ms * 1000) AS event_time,
       make_timestamp((ms // 3600000 + 1) * 3600000 * 1000) AS hour_end
FROM a WHERE n >= 3 AND ad_id IS NOT NULL AND ms IS NOT NULL
