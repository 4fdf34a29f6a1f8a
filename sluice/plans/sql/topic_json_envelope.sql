SELECT msg_key AS key, value, {'topic': topic, 'partition': "partition", 'offset': "offset"} AS metadata
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
