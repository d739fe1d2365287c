-- Deliveries and tracked statuses per 5-second slot of posting time (slots aligned to the epoch).
WITH slotted AS (
  SELECT epoch_us(created_at) - (((epoch_us(created_at) % 5000000) + 5000000) % 5000000) AS start_us,
         coalesce(regexp_matches(text, '(?i)(^|[^\pL\pN_])(#NFL|#NHL|#MLB|#NBA)($|[^\pL\pN_])'), false) AS tracked
  FROM statuses
)
SELECT to_timestamp(start_us / 1000000) AS batch_start,
       to_timestamp(start_us / 1000000 + 5) AS batch_end,
       count(*) AS statuses,
       count(*) FILTER (WHERE tracked) AS tracked,
       count(*) FILTER (WHERE tracked) / 5.0 AS tracked_per_second
FROM slotted
GROUP BY start_us
