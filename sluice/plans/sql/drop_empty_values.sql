SELECT * FROM topic_records WHERE value IS NOT NULL AND length(value) > 0
