WITH r AS (
  SELECT reading_seq, sensor_id, reading_time, (reading_time * 1000 // 3000 + 1) * 3000 AS e,
         max(reading_time * 1000) OVER (ORDER BY reading_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings WHERE reading_time IS NOT NULL)
SELECT reading_seq, sensor_id, reading_time, make_timestamp(e * 1000) AS window_end FROM r WHERE m - 1000 >= e - 1
