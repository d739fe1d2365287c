-- Tracked statuses per UTC posting date and label.
WITH labelled AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         array_to_string(list_sort(list_distinct(list_filter(
           regexp_split_to_array(text, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda t: t IN ('#NFL', '#NHL', '#MLB', '#NBA')))), ' ') AS hashtags
  FROM statuses
  WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#NFL|#NHL|#MLB|#NBA)($|[^\pL\pN_])')
)
SELECT day, hashtags, count(*) AS count FROM labelled GROUP BY day, hashtags
