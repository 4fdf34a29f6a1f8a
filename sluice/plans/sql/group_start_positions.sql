WITH e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM topic_records GROUP BY topic, "partition"),
p AS (SELECT topic, "partition" FROM e UNION SELECT topic, "partition" FROM group_offsets)
SELECT g.group_id, p.topic, p."partition", coalesce(c.committed_offset, e.log_end, 0) AS start_offset,
       c.committed_offset IS NOT NULL AS committed
FROM (SELECT DISTINCT group_id, topic FROM group_offsets) g JOIN p ON g.topic = p.topic
LEFT JOIN e ON e.topic = p.topic AND e."partition" = p."partition"
LEFT JOIN group_offsets c ON c.group_id = g.group_id AND c.topic = p.topic AND c."partition" = p."partition"
