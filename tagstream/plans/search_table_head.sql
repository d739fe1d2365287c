-- The first five rows of the #flu search table, newest first.
WITH best AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC, favorite_count DESC, created_at DESC, text DESC NULLS LAST, geo.lat DESC NULLS LAST, geo.lon DESC NULLS LAST) = 1
)
SELECT id AS tweetID, text AS tweetText, retweet_count AS tweetRetweetCt, favorite_count AS tweetFavoriteCt,
       created_at AT TIME ZONE 'UTC' AS tweetCreated, "user".id AS userID, "user".time_zone AS userTimezone
FROM best
WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#flu)($|[^\pL\pN_])')
ORDER BY created_at DESC, id DESC
LIMIT 5
