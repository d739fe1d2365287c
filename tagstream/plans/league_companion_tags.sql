-- Distinct statuses per tracked tag and other hashtag in the same text.
WITH found AS (
  SELECT id, unnest(list_distinct(list_transform(
           regexp_extract_all(text, '(?:^|[^\pL\pN_])(#[\pL\pN_]+)', 1), lambda t: lower(t)))) AS hashtag,
         row_number() OVER () AS row
  FROM statuses
), tracked AS (
  SELECT unnest(['#NFL', '#NHL', '#MLB', '#NBA']) AS tag
)
SELECT tag, other.hashtag AS companion, count(DISTINCT own.id) AS statuses
FROM tracked
JOIN found AS own ON own.hashtag = lower(tag)
JOIN found AS other ON other.row = own.row AND other.hashtag <> own.hashtag
GROUP BY tag, other.hashtag
