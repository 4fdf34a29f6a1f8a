SELECT * FROM (
  SELECT user_id, ip, login_seq, event_time, row_number() OVER (PARTITION BY user_id ORDER BY login_seq) - 1 AS known_addresses
  FROM (SELECT user_id, ip, min(login_seq) AS login_seq, arg_min(event_time, login_seq) AS event_time
        FROM login_events WHERE event_type = 'success' AND ip IS NOT NULL GROUP BY user_id, ip))
WHERE known_addresses > 0
