SELECT reading_seq, strftime(make_timestamp(reading_time * 1000000), '%Y%m%d') AS day,
       sensor_id || ',' || reading_time || ',' || CAST(temperature AS VARCHAR) || ',' || CAST(diff AS VARCHAR) AS line
FROM (
  SELECT sensor_id, reading_seq, reading_time, temperature,
         abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_time, reading_seq)) AS diff
  FROM sensor_readings WHERE reading_time IS NOT NULL AND temperature IS NOT NULL)
WHERE diff > 1.7
