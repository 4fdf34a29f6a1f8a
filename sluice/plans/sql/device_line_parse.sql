WITH p AS (
  SELECT path, line_no, line, regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS device_id, (CASE WHEN regexp_matches(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS temp_before,
         (CASE WHEN regexp_matches(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS temp_now, regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS temp_now_text, (CASE WHEN regexp_matches(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT) END) AS epoch, len(f) AS n
  FROM (SELECT *, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS f FROM device_lines))
SELECT path, line_no, device_id, temp_before, temp_now, make_timestamp(epoch * 1000000) AS event_time
FROM p WHERE n >= 4 AND length(device_id) > 0 AND temp_before IS NOT NULL AND temp_now IS NOT NULL AND epoch IS NOT NULL
