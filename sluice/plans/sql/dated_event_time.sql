SELECT "partition", "offset", json_extract_string(value, '$.date') AS date_text,
       CASE WHEN regexp_matches(json_extract_string(value, '$.date'), '^[0-9]{14}$')
            THEN try_strptime(json_extract_string(value, '$.date'), '%Y%m%d%H%M%S') END AS event_time,
       strftime(CASE WHEN regexp_matches(json_extract_string(value, '$.date'), '^[0-9]{14}$')
            THEN try_strptime(json_extract_string(value, '$.date'), '%Y%m%d%H%M%S') END, '%Y%m%d') AS day
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'dated') WHERE value IS NOT NULL
