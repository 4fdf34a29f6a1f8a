SELECT sensor_id, make_timestamp((reading_time // 3600) * 3600 * 1000000) AS hour_start, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       count(*) FILTER (WHERE temperature < 32.0) AS freezing
FROM sensor_readings WHERE reading_time IS NOT NULL GROUP BY sensor_id, reading_time // 3600
