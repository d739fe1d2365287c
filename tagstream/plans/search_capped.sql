-- The 5000 newest statuses carrying #flu, one per id (its copy with most retweets, then favorites).
WITH best AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC, favorite_count DESC, created_at DESC, text DESC NULLS LAST, geo.lat DESC NULLS LAST, geo.lon DESC NULLS LAST) = 1
)
SELECT id, text, created_at AT TIME ZONE 'UTC' AS created_at, retweet_count, favorite_count, source, geo,
       CASE WHEN "user" IS NULL THEN NULL ELSE
         {'id': "user".id, 'name': "user".name, 'screen_name': "user".screen_name,
          'profile_image_url': "user".profile_image_url, 'created_at': "user".created_at AT TIME ZONE 'UTC',
          'description': "user".description, 'followers_count': "user".followers_count,
          'friends_count': "user".friends_count, 'location': "user".location, 'time_zone': "user".time_zone} END AS "user"
FROM best
WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#flu)($|[^\pL\pN_])')
ORDER BY created_at DESC, id DESC
LIMIT 5000
