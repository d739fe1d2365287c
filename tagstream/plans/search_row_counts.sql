-- Statuses along the #flu search path: matches, kept by the 5000 cap, and of those with a time zone.
WITH best AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC, favorite_count DESC, created_at DESC, text DESC NULLS LAST, geo.lat DESC NULLS LAST, geo.lon DESC NULLS LAST) = 1
), hits AS (
  SELECT * FROM best WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#flu)($|[^\pL\pN_])')
), capped AS (
  SELECT * FROM hits ORDER BY created_at DESC, id DESC LIMIT 5000
)
SELECT (SELECT count(*) FROM hits) AS matches,
       least((SELECT count(*) FROM hits), 5000) AS capped,
       (SELECT count(*) FROM capped WHERE "user".time_zone IS NOT NULL) AS with_timezone
