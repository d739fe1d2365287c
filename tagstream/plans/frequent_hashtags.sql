-- Hashtags that at least one post in 200 holds.
WITH tags AS (
  SELECT DISTINCT post_id, lower(unnest(regexp_extract_all(text, '(^|[^\pL\pN_])(#[\pL\pN_]+)', 2))) AS hashtag FROM open_posts
)
SELECT hashtag, count(*) AS posts, count(*) / (SELECT count(*) FROM open_posts) AS share
FROM tags GROUP BY hashtag HAVING 200 * count(*) >= (SELECT count(*) FROM open_posts)
