SELECT "partition", "offset", f[1] AS username, (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END) AS age
FROM (SELECT *, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS f FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'students') WHERE value IS NOT NULL)
WHERE len(f) >= 2 AND (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END) IS NOT NULL
