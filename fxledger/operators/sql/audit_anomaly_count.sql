-- Number of audit anomalies, 2021-12-31 to 2026-12-31.
SELECT CAST(COUNT(*) FILTER (WHERE status <> 'OK') AS BIGINT) AS anomaly_count FROM (
WITH scope AS (
  SELECT DISTINCT rtrim(symbol) AS currency FROM currency_master WHERE is_active = 'O' AND is_reference = 'N'
), src AS (
  SELECT rtrim(d.currency) AS currency, CAST(d.time_period AS TIMESTAMP) AS rate_date, d.obs_value AS source_value
  FROM daily_rates d
  WHERE d.obs_value IS NOT NULL AND d.time_period BETWEEN DATE '2021-12-31' AND DATE '2026-12-31'
    AND rtrim(d.currency) IN (SELECT currency FROM scope)
), tgt AS (
  SELECT rtrim(m.symbol) AS currency, h.valid_from AS rate_date, h.rate AS target_value, h.history_id AS target_id
  FROM currency_history h JOIN currency_master m ON m.currency_id = h.currency_id
  WHERE h.valid_from >= TIMESTAMP '2021-12-31 00:00:00' AND h.valid_from < TIMESTAMP '2027-01-01 00:00:00'
)
SELECT CASE WHEN t.currency IS NULL THEN 'MISSING_IN_TARGET'
            WHEN s.currency IS NULL THEN 'EXTRA_IN_TARGET'
            WHEN t.target_value <> s.source_value THEN 'VALUE_MISMATCH' ELSE 'OK' END AS status,
  COALESCE(t.currency, s.currency) AS currency, COALESCE(t.rate_date, s.rate_date) AS rate_date,
  s.source_value, t.target_value, CAST(t.target_id AS BIGINT) AS target_id
FROM src s FULL OUTER JOIN tgt t ON t.currency = s.currency AND t.rate_date = s.rate_date
)
