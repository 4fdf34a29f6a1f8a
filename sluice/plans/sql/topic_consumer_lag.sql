WITH e AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM topic_records GROUP BY topic, "partition")
SELECT g.group_id, g.topic, g."partition", g.committed_offset, coalesce(e.log_end_offset, 0) AS log_end_offset,
       CASE WHEN g.committed_offset IS NULL THEN 0 ELSE greatest(coalesce(e.log_end_offset, 0) - g.committed_offset, 0) END AS lag
FROM group_offsets g LEFT JOIN e ON e.topic = g.topic AND e."partition" = g."partition"
