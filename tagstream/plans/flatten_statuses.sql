-- Every status as a row of the fifteen-column search table.
SELECT id AS tweetID, text AS tweetText, retweet_count AS tweetRetweetCt, favorite_count AS tweetFavoriteCt,
       source AS tweetSource, created_at AT TIME ZONE 'UTC' AS tweetCreated, "user".id AS userID, "user".screen_name AS userScreen,
       "user".name AS userName, "user".created_at AT TIME ZONE 'UTC' AS userCreateDt, "user".description AS userDesc,
       "user".followers_count AS userFollowerCt, "user".friends_count AS userFriendsCt,
       "user".location AS userLocation, "user".time_zone AS userTimezone
FROM statuses
