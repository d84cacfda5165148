-- Business rows whose stored inverse is not the 12-decimal reciprocal of their rate.
WITH r AS (
  SELECT 'currency_history' AS source_table, CAST(history_id AS BIGINT) AS row_id, CAST(currency_id AS BIGINT) AS currency_id,
    rate, inverse_rate FROM currency_history
  UNION ALL
  SELECT 'currency_master', CAST(currency_id AS BIGINT), CAST(currency_id AS BIGINT), spot_rate, inverse_rate FROM currency_master
), e AS (
  SELECT *, CASE WHEN rate IS NULL OR abs(rate) <= 0.000001 THEN NULL ELSE
    CAST(sign(rate) * CAST((2000000000000000000000000 + CAST(abs(rate) * 1000000000000 AS HUGEINT)) // (2 * CAST(abs(rate) * 1000000000000 AS HUGEINT)) AS DECIMAL(38,0))
      / 1000000000000 AS DECIMAL(18,12)) END AS expected_inverse
  FROM r
)
SELECT * FROM e WHERE inverse_rate IS DISTINCT FROM expected_inverse
