-- Latest positive business rate per active non-reference currency.
WITH v AS (
  SELECT m.currency_id, m.symbol, h.valid_from, h.history_id, h.rate
  FROM currency_master m JOIN currency_history h ON h.currency_id = m.currency_id
  WHERE m.is_active = 'O' AND m.is_reference = 'N' AND h.rate > 0
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY currency_id ORDER BY valid_from DESC, history_id DESC) AS rn FROM v
)
SELECT CAST(currency_id AS BIGINT) AS currency_id, symbol, valid_from AS last_rate_date,
  rate AS last_rate_value, history_id FROM r WHERE rn = 1
