WITH r AS (SELECT "partition", "offset", value, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS i,
                  count(*) OVER (PARTITION BY "partition") AS n
           FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'ragged') WHERE value IS NOT NULL AND length(value) > 0)
SELECT "partition", (i // 2)::BIGINT AS batch_no, list("offset" ORDER BY "offset") AS offsets, list(value ORDER BY "offset") AS values
FROM r WHERE (i // 2) * 2 + 2 <= n GROUP BY "partition", i // 2
