-- Currency master after inserting the default currencies whose symbol is absent.
WITH seeds(symbol, spot_rate, tariff_rate, inverse_rate, is_reference) AS (VALUES
  ('EUR', 1, 1, 1, 'O'), ('USD', 1.1215, 1.1215, 0.885112409276, 'N'), ('CNY', 7.7168, 1.7168, 0.141470729706, 'N'))
SELECT symbol, spot_rate, tariff_rate, inverse_rate, is_active, is_reference FROM currency_master
UNION ALL
SELECT symbol, CAST(spot_rate AS DECIMAL(18,12)), CAST(tariff_rate AS DECIMAL(18,12)), CAST(inverse_rate AS DECIMAL(18,12)),
  'O', is_reference FROM seeds WHERE symbol NOT IN (SELECT rtrim(symbol) FROM currency_master WHERE symbol IS NOT NULL)
