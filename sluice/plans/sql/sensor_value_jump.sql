SELECT sensor_id, reading_seq, temperature, diff FROM (
  SELECT sensor_id, reading_seq, temperature,
         abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_time, reading_seq)) AS diff
  FROM sensor_readings WHERE reading_time IS NOT NULL AND temperature IS NOT NULL)
WHERE diff > 1.7
