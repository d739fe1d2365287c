-- The ten authors with most distinct statuses behind each league tag, and their share.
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
), held AS (
  SELECT DISTINCT unnest(list_distinct(list_filter(
           regexp_split_to_array(text, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda t: t IN ('#NFL', '#NHL', '#MLB', '#NBA')))) AS tag, user_id, id
  FROM valid
  WHERE id IS NOT NULL AND user_id IS NOT NULL
), totals AS (
  SELECT tag, count(DISTINCT id) AS total FROM held GROUP BY tag
), authors AS (
  SELECT tag, user_id, count(*) AS statuses,
         CAST(row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank
  FROM held GROUP BY tag, user_id
)
SELECT tag, user_id AS "userID", statuses, statuses / total AS share, rank
FROM authors JOIN totals USING (tag) WHERE rank <= 10
