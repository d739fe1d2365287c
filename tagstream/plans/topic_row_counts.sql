-- Records of topic Twitter: all, past the length guard, and valid envelopes.
WITH rec AS (
  SELECT value, octet_length(value) > 50 AS collected, try(decode(value)) AS s
  FROM topic_records
  WHERE topic = 'Twitter'
), checked AS (
  SELECT coalesce(collected, false) AS collected,
         CASE
           WHEN NOT coalesce(collected, false) THEN false
           WHEN s IS NULL THEN false
           WHEN NOT json_valid(s) THEN false
           WHEN json_type(s) <> 'OBJECT' THEN false
           WHEN json_extract(s, '$.user') IS NULL OR json_extract(s, '$.location') IS NULL
             OR json_extract(s, '$.id') IS NULL OR json_extract(s, '$.created_at') IS NULL
             OR coalesce(json_type(s, '$.text'), 'NULL') <> 'VARCHAR' THEN false
           ELSE true
         END AS valid
  FROM rec
)
SELECT count(*) AS all_records, count(*) FILTER (WHERE collected) AS collected, count(*) FILTER (WHERE valid) AS valid
FROM checked
