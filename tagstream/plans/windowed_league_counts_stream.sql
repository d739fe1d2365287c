-- Hourly label counts of tracked statuses; a window is closed when the latest posting time is
-- three days past its end.
WITH tracked AS (
  SELECT created_at,
         array_to_string(list_sort(list_distinct(list_filter(
           regexp_split_to_array(text, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda t: t IN ('#NFL', '#NHL', '#MLB', '#NBA')))), ' ') AS hashtags
  FROM statuses
  WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#NFL|#NHL|#MLB|#NBA)($|[^\pL\pN_])')
), watermark AS (
  SELECT max(created_at) - INTERVAL 3 DAY AS w FROM tracked
), windows AS (
  SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS window_start, hashtags, count(*) AS count
  FROM tracked
  GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, hashtags, count,
       window_start + INTERVAL 1 HOUR <= w AT TIME ZONE 'UTC' AS closed
FROM windows, watermark
