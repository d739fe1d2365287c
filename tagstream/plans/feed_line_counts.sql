-- How the feed's lines split into posts, control lines and quarantined lines.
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
), posts AS (
  SELECT line_id,
         CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
         json_extract_string(value, '$.text') AS text,
         CAST(strptime(json_extract_string(value, '$.created_at'), '%a %b %d %H:%M:%S +0000 %Y') AS TIMESTAMP) AS created_at,
         TRY_CAST(json_extract_string(value, '$.retweet_count') AS BIGINT) AS retweet_count,
         TRY_CAST(json_extract_string(value, '$.favorite_count') AS BIGINT) AS favorite_count,
         json_extract_string(value, '$.source') AS source,
         CASE WHEN json_type(value, '$.geo') = 'OBJECT' THEN
           {'lat': TRY_CAST(json_extract_string(value, '$.geo.lat') AS DOUBLE), 'lon': TRY_CAST(json_extract_string(value, '$.geo.lon') AS DOUBLE)}
         END AS geo,
         {'id': TRY_CAST(json_extract_string(value, '$.user.id') AS BIGINT),
          'name': json_extract_string(value, '$.user.name'),
          'screen_name': json_extract_string(value, '$.user.screen_name'),
          'profile_image_url': json_extract_string(value, '$.user.profile_image_url'),
          'created_at': CASE WHEN regexp_matches(json_extract_string(value, '$.user.created_at'),
                  '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$')
                THEN CAST(try_strptime(json_extract_string(value, '$.user.created_at'), '%a %b %d %H:%M:%S +0000 %Y') AS TIMESTAMP) END,
          'description': json_extract_string(value, '$.user.description'),
          'followers_count': TRY_CAST(json_extract_string(value, '$.user.followers_count') AS BIGINT),
          'friends_count': TRY_CAST(json_extract_string(value, '$.user.friends_count') AS BIGINT),
          'location': json_extract_string(value, '$.user.location'),
          'time_zone': json_extract_string(value, '$.user.time_zone')} AS "user"
  FROM classified
  WHERE kind = 'post'
)
SELECT count(*) FILTER (WHERE kind = 'post') AS posts, count(*) FILTER (WHERE kind = 'control') AS control,
       count(*) FILTER (WHERE kind = 'quarantined') AS quarantined
FROM classified
