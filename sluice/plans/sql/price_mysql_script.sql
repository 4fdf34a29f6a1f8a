WITH f AS (SELECT "partition", "offset", string_split(regexp_replace(value, ',+$', ''), ',') AS f
           FROM topic_records WHERE topic = 'prices' AND value IS NOT NULL),
p AS (SELECT "partition", "offset", TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS num, TRY_CAST(f[3] AS INTEGER) AS price
      FROM f WHERE len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')),
w AS (SELECT id, arg_max(num, ("offset", "partition")) AS num, arg_max(price, ("offset", "partition")) AS price
      FROM p WHERE id IS NOT NULL AND price IS NOT NULL GROUP BY id)
SELECT id, 'replace into prices(id,num,price) values(' || id || ',''' || replace(replace(num, '\', '\\'), '''', '\''')
       || ''',' || price || ');' AS statement
FROM w
