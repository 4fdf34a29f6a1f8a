SELECT reading_seq, sensor_id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'warning' ELSE 'healthy' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
