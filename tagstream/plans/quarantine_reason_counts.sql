-- Payloads past the length guard that are not envelopes, per topic and reason, over every topic.
WITH rec AS (
  SELECT topic, try(decode(value)) AS s
  FROM topic_records
  WHERE octet_length(value) > 50
), checked AS (
  SELECT topic,
         CASE
           WHEN s IS NULL THEN 'not_utf8'
           WHEN NOT json_valid(s) THEN 'not_json'
           WHEN json_type(s) <> 'OBJECT' THEN 'not_json'
           WHEN json_extract(s, '$.user') IS NULL OR json_extract(s, '$.location') IS NULL
             OR json_extract(s, '$.id') IS NULL OR json_extract(s, '$.created_at') IS NULL
             OR coalesce(json_type(s, '$.text'), 'NULL') <> 'VARCHAR' THEN 'missing_field'
         END AS reason
  FROM rec
)
SELECT topic, reason, count(*) AS count FROM checked WHERE reason IS NOT NULL GROUP BY topic, reason
