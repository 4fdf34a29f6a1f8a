WITH sensor_readings AS (SELECT * FROM (SELECT *, max(reading_time * 1000) OVER (ORDER BY reading_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_prev
  FROM sensor_readings WHERE reading_time IS NOT NULL)
  WHERE m_prev IS NULL OR NOT (m_prev - 1000 >= (reading_time * 1000 // 3000 + 1) * 3000 - 1))
SELECT sensor_id, make_timestamp((reading_time // 3) * 3 * 1000000) AS window_start,
       make_timestamp(((reading_time // 3) * 3 + 3) * 1000000) AS window_end, min(temperature) AS min_temperature
FROM sensor_readings WHERE reading_time IS NOT NULL AND temperature IS NOT NULL
GROUP BY sensor_id, reading_time // 3
