SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
