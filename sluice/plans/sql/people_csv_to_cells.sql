SELECT row_key, family, qualifier, arg_max(value, ("offset", "partition")) AS value, arg_max(version, ("offset", "partition")) AS version
FROM (
  SELECT "partition", "offset", row_key, 'cf' AS family, 'name' AS qualifier, name AS value, epoch_ms(ts) AS version FROM (
  SELECT "partition", "offset", ts, f[1] AS row_key, f[2] AS name, f[3] AS age
  FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'people') WHERE value IS NOT NULL AND length(value) > 0) WHERE len(f) >= 3)
  UNION ALL
  SELECT "partition", "offset", row_key, 'cf', 'age', age, epoch_ms(ts) FROM (
  SELECT "partition", "offset", ts, f[1] AS row_key, f[2] AS name, f[3] AS age
  FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'people') WHERE value IS NOT NULL AND length(value) > 0) WHERE len(f) >= 3)) GROUP BY row_key, family, qualifier
