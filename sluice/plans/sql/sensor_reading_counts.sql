SELECT sensor_id, count(*) AS readings FROM sensor_readings GROUP BY sensor_id
