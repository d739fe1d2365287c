-- Every distinct hashtag of each status, by the status's current copy.
WITH best AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC, favorite_count DESC, created_at DESC, text DESC NULLS LAST) = 1
)
SELECT DISTINCT lower(unnest(regexp_extract_all(text, '(^|[^\pL\pN_])(#[\pL\pN_]+)', 2))) AS hashtag, id, created_at
FROM best
