-- Records of Twitter whose value did not arrive in the 24 hours before them.
SELECT "partition", "offset", "timestamp", value FROM topic_records
WHERE topic = 'Twitter'
QUALIFY value IS NULL OR coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") > INTERVAL 24 HOUR, true)
