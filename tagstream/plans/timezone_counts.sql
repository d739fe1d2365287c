-- Statuses per author time zone among the 5000 newest #flu statuses.
WITH best AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC, favorite_count DESC, created_at DESC, text DESC NULLS LAST, geo.lat DESC NULLS LAST, geo.lon DESC NULLS LAST) = 1
), capped AS (
  SELECT * FROM best
  WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#flu)($|[^\pL\pN_])')
  ORDER BY created_at DESC, id DESC
  LIMIT 5000
)
SELECT "user".time_zone AS userTimezone, count(*) AS count
FROM capped
WHERE "user".time_zone IS NOT NULL
GROUP BY 1
