SELECT min(reading_seq) AS reading_seq, sensor_id, make_timestamp(reading_time * 1000000) AS event_time, temperature,
       strftime(make_timestamp(reading_time * 1000000), '%Y%m%d') AS day
FROM sensor_readings WHERE reading_time IS NOT NULL GROUP BY sensor_id, reading_time, temperature
