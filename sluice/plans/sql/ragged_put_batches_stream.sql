WITH records AS (
  SELECT "partition", "offset", regexp_replace(value, ',+$', '') AS value,
         row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS i, count(*) OVER (PARTITION BY "partition") AS n
  FROM (SELECT DISTINCT "partition", "offset", value FROM topic_records WHERE topic = 'ragged' AND length(value) > 0))
SELECT "partition", i // 2 AS batch_no, "offset", f[1] || '_' || f[2] AS row_key, 'column' || (k - 1) AS qualifier, f[k] AS value
FROM (SELECT *, string_split(value, ',') AS f FROM records WHERE i // 2 * 2 + 2 <= n), range(3, 64) r(k)
WHERE k <= len(f)
