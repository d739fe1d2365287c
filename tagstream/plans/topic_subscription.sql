-- Every record of topics Twitter and testtopic, once.
SELECT topic, "partition", "offset", key, value, "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM topic_records
WHERE topic IN ('Twitter', 'testtopic')
