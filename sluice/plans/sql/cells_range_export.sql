SELECT row_key, row_key || ' ' || array_to_string(list(value ORDER BY qualifier::BLOB), '_') AS line FROM (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM cells WHERE family = 'cf' AND row_key >= '001' AND row_key < '005' GROUP BY row_key, family, qualifier) GROUP BY row_key
