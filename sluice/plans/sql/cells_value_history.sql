WITH c AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells),
m AS (SELECT *, CASE WHEN lag(version) OVER w IS NULL OR value IS DISTINCT FROM lag(value) OVER w THEN 1 ELSE 0 END AS starts
      FROM c WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY version)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS period FROM m),
g AS (SELECT row_key, family, qualifier, period, min(version) AS t, min(value) AS value, count(*) AS versions
      FROM p GROUP BY row_key, family, qualifier, period)
SELECT row_key, family, qualifier, make_timestamp(t * 1000) AS valid_from,
       make_timestamp(lead(t) OVER (PARTITION BY row_key, family, qualifier ORDER BY t) * 1000) AS valid_to, value, versions
FROM g
