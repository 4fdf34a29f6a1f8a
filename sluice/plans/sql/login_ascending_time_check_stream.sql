SELECT login_seq, user_id, event_time, m AS latest_time, m - event_time AS behind_seconds
FROM (SELECT *, max(event_time) OVER (ORDER BY login_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM login_events)
WHERE event_time < m
