SELECT "partition", "offset", value || ',flinkx' AS value FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'relay') WHERE value IS NOT NULL
