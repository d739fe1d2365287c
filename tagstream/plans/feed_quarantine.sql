-- Malformed feed lines with the reason they were set aside.
WITH lines AS (
  SELECT line_id, value,
         regexp_matches(value, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') AS blank,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM feed_lines
), classified AS (
  SELECT *,
         CASE
           WHEN blank THEN 'control'
           WHEN is_object AND (json_exists(value, '$.delete') OR json_exists(value, '$.limit')) THEN 'control'
           WHEN NOT is_object THEN 'quarantined'
           WHEN coalesce(json_type(value, '$.id'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'quarantined'
           WHEN coalesce(json_type(value, '$.created_at'), '') <> 'VARCHAR'
             OR NOT regexp_matches(json_extract_string(value, '$.created_at'),
                  '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$')
             OR try_strptime(json_extract_string(value, '$.created_at'), '%a %b %d %H:%M:%S +0000 %Y') IS NULL THEN 'quarantined'
           WHEN coalesce(json_type(value, '$.user'), '') <> 'OBJECT' THEN 'quarantined'
           WHEN coalesce(json_type(value, '$.retweet_count'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
             OR coalesce(json_type(value, '$.favorite_count'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'quarantined'
           ELSE 'post'
         END AS kind
  FROM lines
), reasons AS (
  SELECT line_id, value,
         CASE
           WHEN NOT is_object THEN 'not_json'
           WHEN coalesce(json_type(value, '$.id'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_id'
           WHEN coalesce(json_type(value, '$.created_at'), '') <> 'VARCHAR'
             OR NOT regexp_matches(json_extract_string(value, '$.created_at'),
                  '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$')
             OR try_strptime(json_extract_string(value, '$.created_at'), '%a %b %d %H:%M:%S +0000 %Y') IS NULL THEN 'bad_created_at'
           WHEN coalesce(json_type(value, '$.user'), '') <> 'OBJECT' THEN 'bad_user'
           ELSE 'bad_counter'
         END AS reason
  FROM classified
  WHERE kind = 'quarantined'
)
SELECT line_id, reason, value FROM reasons
