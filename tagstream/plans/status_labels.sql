-- Every status with its exact league label.
SELECT id,
       array_to_string(list_sort(list_distinct(list_filter(
         regexp_split_to_array(text, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
         lambda t: t IN ('#NFL', '#NHL', '#MLB', '#NBA')))), ' ') AS hashtags
FROM statuses
