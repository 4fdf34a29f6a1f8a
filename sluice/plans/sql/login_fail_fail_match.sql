WITH o AS (
  SELECT user_id, login_seq, event_type, event_time,
         lead(login_seq) OVER w AS n_seq, lead(event_type) OVER w AS n_type, lead(event_time) OVER w AS n_time
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_seq))
SELECT user_id, login_seq AS first_seq, n_seq AS second_seq, event_time AS first_time, n_time AS second_time,
       'warning' AS warning_msg
FROM o WHERE event_type = 'fail' AND n_type = 'fail' AND n_time - event_time < 600
