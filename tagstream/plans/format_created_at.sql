-- Every status time as the envelope's UTC text date.
SELECT id, strftime(created_at AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S UTC %Y') AS created_text
FROM statuses
