-- Periods in which each retweet count of a status held.
WITH reads AS (
  SELECT status_id, observed_at, max(retweet_count) AS retweet_count
  FROM counter_reads WHERE retweet_count IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, lag(retweet_count) OVER (PARTITION BY status_id ORDER BY observed_at) AS before FROM reads
)
SELECT status_id, retweet_count, observed_at AS valid_from,
       lead(observed_at) OVER (PARTITION BY status_id ORDER BY observed_at) AS valid_to
FROM marked WHERE before IS DISTINCT FROM retweet_count
