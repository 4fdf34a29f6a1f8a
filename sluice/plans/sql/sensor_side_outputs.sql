SELECT 'main' AS channel, reading_seq, sensor_id, temperature, NULL::VARCHAR AS message FROM sensor_readings
UNION ALL
SELECT 'freezing', reading_seq, sensor_id, temperature, 'Freezing Alarm for ' || sensor_id FROM sensor_readings WHERE temperature < 32.0
UNION ALL
SELECT 'second', reading_seq, sensor_id, temperature, 'sssss ' || sensor_id FROM sensor_readings WHERE temperature >= 32.0
