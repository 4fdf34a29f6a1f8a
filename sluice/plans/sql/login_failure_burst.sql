WITH e AS (
  SELECT *, min(event_time) OVER (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) + 2 AS fired_at
  FROM login_events),
f AS (SELECT * FROM e WHERE event_type = 'fail'),
g AS (SELECT user_id, fired_at, count(*) AS n, arg_min(login_seq, (event_time, login_seq)) AS first_seq FROM f GROUP BY user_id, fired_at)
SELECT f.user_id, f.login_seq, f.ip, f.event_time, f.fired_at FROM g JOIN f ON f.login_seq = g.first_seq WHERE g.n >= 2
