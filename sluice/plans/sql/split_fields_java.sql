SELECT "partition", "offset", (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS fields, len((CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END))::INTEGER AS n_fields
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'ragged') WHERE value IS NOT NULL
