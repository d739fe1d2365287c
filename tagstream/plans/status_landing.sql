-- Every landed status row, unchanged.
SELECT id, text, created_at AT TIME ZONE 'UTC' AS created_at, retweet_count, favorite_count, source, geo,
       CASE WHEN "user" IS NULL THEN NULL ELSE
         {'id': "user".id, 'name': "user".name, 'screen_name': "user".screen_name,
          'profile_image_url': "user".profile_image_url, 'created_at': "user".created_at AT TIME ZONE 'UTC',
          'description': "user".description, 'followers_count': "user".followers_count,
          'friends_count': "user".friends_count, 'location': "user".location, 'time_zone': "user".time_zone} END AS "user"
FROM statuses
