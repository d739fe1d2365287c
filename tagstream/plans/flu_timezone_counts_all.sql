-- Statuses per author time zone among all #flu statuses, ranked.
WITH best AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC, favorite_count DESC, created_at DESC, text DESC NULLS LAST, geo.lat DESC NULLS LAST, geo.lon DESC NULLS LAST) = 1
), counts AS (
  SELECT "user".time_zone AS userTimezone, count(*) AS count
  FROM best
  WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#flu)($|[^\pL\pN_])') AND "user".time_zone IS NOT NULL
  GROUP BY 1
)
SELECT userTimezone, count, CAST(row_number() OVER (ORDER BY count DESC, userTimezone ASC) AS INTEGER) AS rank
FROM counts
