SELECT user_id, make_timestamp((event_time // 3600) * 3600 * 1000000) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'fail') AS failures, count(DISTINCT ip) AS addresses,
       count(*) FILTER (WHERE event_type = 'fail') / count(*) AS failure_share
FROM login_events GROUP BY user_id, event_time // 3600
