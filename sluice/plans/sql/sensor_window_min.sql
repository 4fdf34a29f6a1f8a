SELECT sensor_id, make_timestamp((reading_time // 3) * 3 * 1000000) AS window_start,
       make_timestamp(((reading_time // 3) * 3 + 3) * 1000000) AS window_end, min(temperature) AS min_temperature
FROM sensor_readings WHERE reading_time IS NOT NULL AND temperature IS NOT NULL
GROUP BY sensor_id, reading_time // 3
