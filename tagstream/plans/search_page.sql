-- First result page of a #flu search: the fifteen newest matching statuses.
WITH best AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC, favorite_count DESC, created_at DESC, text DESC NULLS LAST, geo.lat DESC NULLS LAST, geo.lon DESC NULLS LAST) = 1
), page AS (
  SELECT id, created_at AT TIME ZONE 'UTC' AS created_at, text, "user".id AS user_id
  FROM best
  WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#flu)($|[^\pL\pN_])')
  ORDER BY created_at DESC, id DESC
  LIMIT 15
)
SELECT id, created_at, text, user_id, CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank
FROM page
