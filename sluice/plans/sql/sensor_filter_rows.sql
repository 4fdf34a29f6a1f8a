SELECT 'equals' AS predicate, reading_seq, sensor_id, reading_time, temperature FROM sensor_readings
WHERE temperature > 30 AND sensor_id = 'sensor_1'
UNION ALL
SELECT 'contains', reading_seq, sensor_id, reading_time, temperature FROM sensor_readings
WHERE temperature > 30 AND contains(sensor_id, '_1')
