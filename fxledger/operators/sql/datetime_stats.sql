-- Earliest, latest, mean and median instant of the history's timestamps.
WITH instants AS (
  SELECT variable, epoch_us(value) AS us FROM (SELECT valid_from, valid_to, created_at, updated_at FROM currency_history)
  UNPIVOT (value FOR variable IN (valid_from, valid_to, created_at, updated_at))
), placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY variable ORDER BY us) AS place, COUNT(*) OVER (PARTITION BY variable) AS n FROM instants
), summed AS (
  SELECT variable, MIN(us) AS low, MAX(us) AS high, SUM(us) // COUNT(*) AS mean,
    SUM(us) FILTER (place IN ((n + 1) // 2, (n + 2) // 2)) // COUNT(*) FILTER (place IN ((n + 1) // 2, (n + 2) // 2)) AS median
  FROM placed GROUP BY variable
)
SELECT names.variable, make_timestamp(low) AS min_value, make_timestamp(high) AS max_value, make_timestamp(CAST(mean AS BIGINT)) AS mean_value,
  make_timestamp(CAST(median AS BIGINT)) AS median_value
FROM (VALUES ('valid_from'), ('valid_to'), ('created_at'), ('updated_at')) names(variable) LEFT JOIN summed ON summed.variable = names.variable
