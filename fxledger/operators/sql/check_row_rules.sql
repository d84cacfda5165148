-- Required fields and three upper-case letter currency codes.
SELECT 'catalog_lines' AS table_name, CAST(line_id AS VARCHAR) AS row_ref, 'required' AS rule FROM catalog_lines
WHERE COALESCE(KEY, '') = '' OR COALESCE(CURRENCY, '') = '' OR COALESCE(TITLE, '') = '' OR COALESCE(TITLE_COMPL, '') = ''
UNION ALL
SELECT 'catalog_lines', CAST(line_id AS VARCHAR), 'currency_format' FROM catalog_lines
WHERE NOT regexp_full_match(COALESCE(CURRENCY, ''), '[A-Z]{3}')
UNION ALL
SELECT 'obs_landed', CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR), 'required'
FROM (SELECT DISTINCT file_id, line_no, KEY, CURRENCY, TIME_PERIOD FROM obs_landed)
WHERE COALESCE(KEY, '') = '' OR COALESCE(CURRENCY, '') = '' OR COALESCE(TIME_PERIOD, '') = ''
UNION ALL
SELECT 'obs_landed', CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR), 'currency_format'
FROM (SELECT DISTINCT file_id, line_no, CURRENCY FROM obs_landed)
WHERE NOT regexp_full_match(COALESCE(CURRENCY, ''), '[A-Z]{3}')
