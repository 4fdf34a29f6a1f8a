SELECT g.group_id, r.topic, r."partition", r."offset", r.value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records) r
JOIN group_offsets g ON g.topic = r.topic AND g."partition" = r."partition"
WHERE g.committed_offset IS NOT NULL AND r."offset" >= g.committed_offset
