-- Ranks 2 to 6 of league labels among tracked statuses.
WITH tracked AS (
  SELECT text
  FROM statuses
  WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#NFL|#NHL|#MLB|#NBA)($|[^\pL\pN_])')
), labelled AS (
  SELECT array_to_string(list_sort(list_distinct(list_filter(
           regexp_split_to_array(text, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda t: t IN ('#NFL', '#NHL', '#MLB', '#NBA')))), ' ') AS hashtags
  FROM tracked
), counts AS (
  SELECT hashtags, count(*) AS count FROM labelled WHERE hashtags IS NOT NULL GROUP BY hashtags
), ranked AS (
  SELECT hashtags, count, CAST(row_number() OVER (ORDER BY count DESC, hashtags ASC) AS INTEGER) AS rank FROM counts
)
SELECT hashtags, count, rank FROM ranked WHERE rank BETWEEN 2 AND 6
