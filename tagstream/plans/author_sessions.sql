-- Runs of an author's posts, each less than 30 minutes after the one before it.
WITH posts AS (
  SELECT "user".id AS user_id, created_at, id,
         lag(created_at) OVER (PARTITION BY "user".id ORDER BY created_at) AS before
  FROM statuses
  WHERE "user".id IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR created_at - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session
  FROM posts
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(DISTINCT id) AS statuses
FROM numbered GROUP BY user_id, session
