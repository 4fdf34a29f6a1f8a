WITH e AS (
  SELECT *, lag(event_type) OVER w AS p1, lag(event_type, 2) OVER w AS p2, lag(event_time, 2) OVER w AS t2,
         coalesce(sum(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END)
                  OVER (PARTITION BY user_id ORDER BY event_time, login_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_seq))
SELECT s.user_id, s.login_seq, s.ip, s.event_time, count(*) AS failures, min(f.event_time) AS first_failure_time
FROM e s JOIN e f ON s.user_id = f.user_id AND s.run = f.run AND f.event_type = 'fail'
WHERE s.event_type = 'success' AND s.p1 = 'fail' AND s.p2 = 'fail' AND s.event_time - s.t2 < 600
GROUP BY s.user_id, s.login_seq, s.ip, s.event_time
