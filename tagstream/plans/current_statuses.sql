-- One row per status id: its copy with the largest counters, then the latest, and the number of deliveries.
SELECT id, text, created_at AT TIME ZONE 'UTC' AS created_at, retweet_count, favorite_count, source, geo,
       CASE WHEN "user" IS NULL THEN NULL ELSE
         {'id': "user".id, 'name': "user".name, 'screen_name': "user".screen_name,
          'profile_image_url': "user".profile_image_url, 'created_at': "user".created_at AT TIME ZONE 'UTC',
          'description': "user".description, 'followers_count': "user".followers_count,
          'friends_count': "user".friends_count, 'location': "user".location, 'time_zone': "user".time_zone} END AS "user",
       count(*) OVER (PARTITION BY id) AS deliveries
FROM statuses
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, statuses.created_at DESC NULLS LAST,
           text DESC NULLS LAST, geo.lat DESC NULLS LAST, geo.lon DESC NULLS LAST, source DESC NULLS LAST,
           "user" DESC NULLS LAST) = 1
