-- Weekly share of statuses with #flu per author time zone, in distinct ids.
WITH rows AS (
  SELECT CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week, "user".time_zone AS zone, id,
         coalesce(regexp_matches(text, '(?i)(^|[^\pL\pN_])#flu($|[^\pL\pN_])'), false) AS matched
  FROM statuses
  WHERE "user".time_zone IS NOT NULL
), counts AS (
  SELECT week, zone, count(DISTINCT id) AS statuses, count(DISTINCT id) FILTER (matched) AS flu_statuses
  FROM rows GROUP BY week, zone
)
SELECT week, zone AS "userTimezone", statuses, flu_statuses, flu_statuses / statuses AS share FROM counts
