SELECT reading_seq, sensor_id, reading_time, temperature,
       CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM sensor_readings WHERE temperature IS NOT NULL
