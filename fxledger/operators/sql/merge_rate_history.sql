-- Whole history after upserting all prepared rates, with the action per row.
WITH src AS (
SELECT CAST(m.currency_id AS BIGINT) AS currency_id,
  CAST(d.time_period AS TIMESTAMP) AS valid_from,
  CAST(d.time_period AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 3 MILLISECOND AS valid_to,
  CAST(d.obs_value AS DECIMAL(18,12)) AS rate,
  CASE WHEN d.obs_value = 0 THEN NULL ELSE
    CAST(CAST((2000000000000000000 + CAST(abs(d.obs_value) * 1000000 AS HUGEINT))
      // (2 * CAST(abs(d.obs_value) * 1000000 AS HUGEINT)) * sign(d.obs_value) AS DECIMAL(38,0)) / 1000000000000 AS DECIMAL(18,12)) END AS inverse_rate,
  'etl' AS modified_by, rtrim(d.currency) AS source_currency, d.time_period AS source_time_period
FROM daily_rates d JOIN currency_master m ON rtrim(m.symbol) = rtrim(d.currency)
WHERE d.obs_value IS NOT NULL

), j AS (
  SELECT h.*, s.currency_id AS s_cid, s.valid_from AS s_vf, s.valid_to AS s_vt, s.rate AS s_rate, s.inverse_rate AS s_inv,
    CASE WHEN h.history_id IS NULL THEN 'inserted' WHEN s.currency_id IS NULL THEN 'untouched'
         WHEN h.rate IS DISTINCT FROM s.rate OR h.inverse_rate IS DISTINCT FROM s.inverse_rate OR h.valid_to IS DISTINCT FROM s.valid_to
         THEN 'updated' ELSE 'unchanged' END AS merge_action
  FROM currency_history h FULL OUTER JOIN src s ON s.currency_id = h.currency_id AND s.valid_from = h.valid_from
), top AS (SELECT MAX(history_id) AS m FROM currency_history)
SELECT CAST(CASE WHEN merge_action = 'inserted'
    THEN (SELECT m FROM top) + ROW_NUMBER() OVER (PARTITION BY merge_action = 'inserted' ORDER BY s_cid, s_vf) ELSE history_id END AS BIGINT) AS history_id,
  CAST(COALESCE(currency_id, s_cid) AS BIGINT) AS currency_id, COALESCE(valid_from, s_vf) AS valid_from,
  CASE WHEN merge_action IN ('inserted', 'updated') THEN s_vt ELSE valid_to END AS valid_to,
  CASE WHEN merge_action IN ('inserted', 'updated') THEN s_rate ELSE rate END AS rate,
  CASE WHEN merge_action IN ('inserted', 'updated') THEN s_inv ELSE inverse_rate END AS inverse_rate,
  CASE WHEN merge_action IN ('inserted', 'updated') THEN 'etl' ELSE modified_by END AS modified_by,
  CASE WHEN merge_action = 'inserted' THEN TIMESTAMP '2026-12-31 18:00:00' ELSE created_at END AS created_at,
  CASE WHEN merge_action IN ('inserted', 'updated') THEN TIMESTAMP '2026-12-31 18:00:00' ELSE updated_at END AS updated_at,
  merge_action
FROM j
