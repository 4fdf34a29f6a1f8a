WITH a AS (
  SELECT reading_time AS t, temperature, max(reading_time) OVER (ORDER BY reading_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings WHERE reading_time IS NOT NULL),
b AS (
  SELECT event_time AS t, event_type, max(event_time) OVER (ORDER BY login_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM login_events),
u AS (
  SELECT t, 1 AS readings, CAST(coalesce(temperature > 30, false) AS INT) AS high, 0 AS logins, 0 AS failures FROM a WHERE m IS NULL OR t >= m - 3600
  UNION ALL
  SELECT t, 0, 0, 1, CAST(event_type = 'fail' AS INT) FROM b WHERE m IS NULL OR t >= m - 3600)
SELECT make_timestamp((t // 60) * 60000000) AS minute_start, sum(readings)::BIGINT AS readings, sum(high)::BIGINT AS high,
       sum(logins)::BIGINT AS logins, sum(failures)::BIGINT AS failures
FROM u GROUP BY t // 60
