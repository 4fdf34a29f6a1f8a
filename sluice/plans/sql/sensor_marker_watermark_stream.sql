SELECT sensor_id, make_timestamp(reading_time // 3 * 3 * 1000000) AS window_start,
       make_timestamp((reading_time // 3 * 3 + 3) * 1000000) AS window_end, count(*) AS readings, min(temperature) AS min_temperature
FROM (SELECT *, max(reading_time) FILTER (WHERE sensor_id = 'sensor_1')
             OVER (ORDER BY reading_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS marker
      FROM sensor_readings WHERE reading_time IS NOT NULL)
WHERE marker IS NULL OR (marker - 60) * 1000 < (reading_time // 3 + 1) * 3000 - 1
GROUP BY sensor_id, reading_time // 3
