-- Tracked statuses with the messages appended at most 48 hours after them.
WITH posted AS (
  SELECT id, min(created_at) AS created_at FROM statuses
  WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#NFL|#NHL|#MLB|#NBA)($|[^\pL\pN_])')
  GROUP BY id
)
SELECT id, created_at, count(receipt_id) AS messages, min(appended_at) AS first_appended_at,
       (epoch_us(min(appended_at)) - epoch_us(created_at)) / 1000000 AS delay_seconds
FROM posted LEFT JOIN receipts ON status_id = id AND topic = 'Twitter' AND appended_at <= created_at + INTERVAL 48 HOUR
GROUP BY id, created_at
