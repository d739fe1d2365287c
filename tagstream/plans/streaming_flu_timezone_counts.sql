-- Every #flu delivery per author time zone (no de-duplication, no cap).
SELECT "user".time_zone AS userTimezone, count(*) AS count
FROM statuses
WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#flu)($|[^\pL\pN_])') AND "user".time_zone IS NOT NULL
GROUP BY 1
