-- Child key values without a parent row.
SELECT 'daily_rates_series' AS check_name, currency AS key_value, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM daily_rates d WHERE NOT EXISTS (SELECT 1 FROM rate_series s WHERE s.currency = d.currency) GROUP BY currency
UNION ALL
SELECT 'tariff_series', currency, CAST(COUNT(*) AS BIGINT)
FROM tariff_monthly t WHERE NOT EXISTS (SELECT 1 FROM rate_series s WHERE s.currency = t.currency) GROUP BY currency
UNION ALL
SELECT 'series_catalog', currency, CAST(COUNT(*) AS BIGINT)
FROM rate_series s WHERE NOT EXISTS (SELECT 1 FROM catalog_lines c WHERE c.CURRENCY = s.currency) GROUP BY currency
