-- Payloads topic Twitter holds more than once, compared byte for byte.
SELECT value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_records
WHERE topic = 'Twitter' AND value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
