-- The 5000 newest #flu statuses as the fifteen-column search table.
WITH best AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC, favorite_count DESC, created_at DESC, text DESC NULLS LAST, geo.lat DESC NULLS LAST, geo.lon DESC NULLS LAST) = 1
), capped AS (
  SELECT * FROM best
  WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#flu)($|[^\pL\pN_])')
  ORDER BY created_at DESC, id DESC
  LIMIT 5000
)
SELECT id AS tweetID, text AS tweetText, retweet_count AS tweetRetweetCt, favorite_count AS tweetFavoriteCt,
       source AS tweetSource, created_at AT TIME ZONE 'UTC' AS tweetCreated, "user".id AS userID, "user".screen_name AS userScreen,
       "user".name AS userName, "user".created_at AT TIME ZONE 'UTC' AS userCreateDt, "user".description AS userDesc,
       "user".followers_count AS userFollowerCt, "user".friends_count AS userFriendsCt,
       "user".location AS userLocation, "user".time_zone AS userTimezone
FROM capped
