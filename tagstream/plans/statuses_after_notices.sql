-- Landed statuses without deleted posts, and without points that their authors withdrew.
SELECT id, text, created_at, retweet_count, favorite_count, source,
       CASE WHEN EXISTS (SELECT 1 FROM notices n WHERE n.kind = 'scrub_geo' AND n.user_id = s."user".id AND s.id <= n.status_id)
            THEN NULL ELSE geo END AS geo, "user"
FROM statuses s
WHERE NOT EXISTS (SELECT 1 FROM notices n WHERE n.kind = 'delete' AND n.status_id = s.id)
