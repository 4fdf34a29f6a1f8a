WITH g AS (
  SELECT *, CASE WHEN reading_time - lag(reading_time) OVER w > 600 OR lag(reading_time) OVER w IS NULL THEN 1 ELSE 0 END AS brk
  FROM sensor_readings WHERE reading_time IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time, reading_seq)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY reading_time, reading_seq) AS sid FROM g)
SELECT sensor_id, make_timestamp(min(reading_time) * 1000000) AS session_start,
       make_timestamp((max(reading_time) + 600) * 1000000) AS session_end, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM s GROUP BY sensor_id, sid
