WITH v AS (
  SELECT "partition", "offset", TRY_CAST(json_extract(value, '$.id') AS BIGINT) AS id,
         json_extract_string(value, '$.name') AS name, json_extract_string(value, '$.sex') AS sex,
         CAST(CAST(json_extract(value, '$.score') AS DOUBLE) AS FLOAT) AS score
  FROM topic_records
  WHERE topic = 'scores' AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
    AND json_type(value, '$.name') IN ('VARCHAR', 'NULL') AND json_type(value, '$.sex') IN ('VARCHAR', 'NULL')
    AND json_type(value, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
w AS (SELECT id, arg_max_null(name, ("offset", "partition")) AS name, arg_max_null(sex, ("offset", "partition")) AS sex,
             arg_max_null(score, ("offset", "partition")) AS score FROM v GROUP BY id),
j AS (SELECT s.id AS stored, w.id AS logged, CAST(s.score AS FLOAT) AS stored_score, w.score AS log_score,
             CASE WHEN s.id IS NULL OR w.id IS NULL THEN []::VARCHAR[] ELSE
               (CASE WHEN s.name IS DISTINCT FROM w.name THEN ['name'] ELSE []::VARCHAR[] END)
               || (CASE WHEN s.sex IS DISTINCT FROM w.sex THEN ['sex'] ELSE []::VARCHAR[] END)
               || (CASE WHEN CAST(s.score AS FLOAT) IS DISTINCT FROM w.score THEN ['score'] ELSE []::VARCHAR[] END)
             END AS differs
      FROM score_store s FULL OUTER JOIN w ON s.id = w.id)
SELECT coalesce(stored, logged) AS id,
       CASE WHEN stored IS NULL THEN 'missing' WHEN logged IS NULL THEN 'unsourced'
            WHEN len(differs) > 0 THEN 'different' ELSE 'same' END AS status,
       differs, stored_score, log_score
FROM j
