SELECT row_key, family, qualifier, arg_max(value, ("offset", "partition")) AS value, arg_max(version, ("offset", "partition")) AS version
FROM (
  SELECT "partition", "offset", f[1] || '_' || f[2] AS row_key, 'cf' AS family, 'column' || (i - 1) AS qualifier, f[i] AS value,
         epoch_ms(ts) AS version
  FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'ragged') WHERE value IS NOT NULL AND length(value) > 0), range(3, 64) r(i)
  WHERE len(f) >= 2 AND i <= len(f)) GROUP BY row_key, family, qualifier
