-- Valid envelopes as rows of leaves.
WITH rec AS (
  SELECT topic, "partition", "offset", value, try(decode(value)) AS s
  FROM topic_records
  WHERE topic = 'Twitter' AND octet_length(value) > 50
), checked AS (
  SELECT *,
         CASE
           WHEN s IS NULL THEN 'not_utf8'
           WHEN NOT json_valid(s) THEN 'not_json'
           WHEN json_type(s) <> 'OBJECT' THEN 'not_json'
           WHEN json_extract(s, '$.user') IS NULL OR json_extract(s, '$.location') IS NULL
             OR json_extract(s, '$.id') IS NULL OR json_extract(s, '$.created_at') IS NULL
             OR coalesce(json_type(s, '$.text'), 'NULL') <> 'VARCHAR' THEN 'missing_field'
         END AS reason
  FROM rec
), valid AS (
  SELECT "partition", "offset", topic,
         json_extract_string(s, '$.id') AS id,
         json_extract_string(s, '$.created_at') AS created_at,
         json_extract_string(s, '$.text') AS text,
         json_extract_string(s, '$.user.id') AS user_id,
         json_extract_string(s, '$.user.name') AS user_name,
         json_extract_string(s, '$.user.screen_name') AS user_screen_name,
         json_extract_string(s, '$.user.profile_image_url') AS user_profile_image_url,
         json_extract_string(s, '$.location.lat') AS location_lat,
         json_extract_string(s, '$.location.lon') AS location_lon
  FROM checked
  WHERE reason IS NULL
)
SELECT "partition", "offset", id, created_at, text, user_id, user_name, user_screen_name,
       user_profile_image_url, location_lat, location_lon
FROM valid
