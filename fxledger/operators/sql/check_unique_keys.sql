-- Repeated keys of landed files, the store and the business history.
SELECT 'landed_file_key' AS check_name,
  CAST(file_id AS VARCHAR) || '|' || CURRENCY || '|' || TIME_PERIOD AS key_value, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM (SELECT DISTINCT file_id, line_no, CURRENCY, TIME_PERIOD FROM obs_landed)
GROUP BY file_id, CURRENCY, TIME_PERIOD HAVING COUNT(*) > 1
UNION ALL
SELECT 'daily_rates_key', currency || '|' || strftime(time_period, '%Y-%m-%d'), CAST(COUNT(*) AS BIGINT)
FROM daily_rates GROUP BY currency, time_period HAVING COUNT(*) > 1
UNION ALL
SELECT 'history_key', CAST(currency_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S'), CAST(COUNT(*) AS BIGINT)
FROM currency_history GROUP BY currency_id, valid_from HAVING COUNT(*) > 1
