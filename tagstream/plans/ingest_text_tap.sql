-- Texts of the statuses the ingest job tracks.
SELECT text
FROM statuses
WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#NFL|#NHL|#MLB|#NBA)($|[^\pL\pN_])')
