-- Earliest of the in-scope currencies' last positive rate dates.
SELECT COALESCE(CAST(MIN(last_d) AS DATE), DATE '1999-04-01') AS start_date FROM (
  SELECT m.currency_id, MAX(h.valid_from) AS last_d
  FROM currency_master m JOIN currency_history h ON h.currency_id = m.currency_id
  WHERE m.is_active = 'O' AND m.is_reference = 'N' AND h.rate > 0
  GROUP BY 1)
