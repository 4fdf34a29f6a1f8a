WITH c AS (SELECT token AS word, count(*) AS n FROM (SELECT path, line_no, unnest((CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END)) AS token, generate_subscripts((CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END), 1) - 1 AS pos FROM text_lines) GROUP BY token)
SELECT true AS is_add, word, k AS count FROM c, range(1, n + 1) r(k)
UNION ALL
SELECT false, word, k FROM c, range(1, n) r(k)
