-- Statuses holding a league tag as a whole tag, case ignored.
SELECT id, text
FROM statuses
WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(#NFL|#NHL|#MLB|#NBA)($|[^\pL\pN_])')
