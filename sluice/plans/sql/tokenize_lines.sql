SELECT path, line_no, pos::INTEGER AS pos, token FROM (SELECT path, line_no, unnest((CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END)) AS token, generate_subscripts((CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END), 1) - 1 AS pos FROM text_lines)
