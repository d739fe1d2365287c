-- Offset range and record count per topic partition.
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records
FROM topic_records
GROUP BY topic, "partition"
