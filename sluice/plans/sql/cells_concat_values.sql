SELECT row_key, array_to_string(list(value ORDER BY qualifier::BLOB), '_') AS joined FROM (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM cells WHERE family = 'cf' GROUP BY row_key, family, qualifier) GROUP BY row_key
