-- Landed currency-days of active series that differ from the store or are new.
WITH latest AS (
WITH lines AS (SELECT DISTINCT * FROM obs_landed),
dups AS (
  SELECT file_id, CURRENCY, TIME_PERIOD FROM lines GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
), flagged AS (
  SELECT l.*,
    CASE WHEN COALESCE(length("KEY") > 20, FALSE) OR COALESCE(length("FREQ") > 1, FALSE) OR COALESCE(length("CURRENCY") > 3, FALSE) OR COALESCE(length("CURRENCY_DENOM") > 3, FALSE) OR COALESCE(length("EXR_TYPE") > 4, FALSE) OR COALESCE(length("EXR_SUFFIX") > 1, FALSE) OR COALESCE(length("OBS_STATUS") > 1, FALSE) OR COALESCE(length("OBS_CONF") > 50, FALSE) OR COALESCE(length("OBS_PRE_BREAK") > 50, FALSE) OR COALESCE(length("OBS_COM") > 50, FALSE) OR COALESCE(length("TIME_FORMAT") > 3, FALSE) OR COALESCE(length("BREAKS") > 50, FALSE) OR COALESCE(length("COLLECTION") > 1, FALSE) OR COALESCE(length("COMPILING_ORG") > 50, FALSE) OR COALESCE(length("DISS_ORG") > 50, FALSE) OR COALESCE(length("DOM_SER_IDS") > 50, FALSE) OR COALESCE(length("PUBL_ECB") > 50, FALSE) OR COALESCE(length("PUBL_MU") > 50, FALSE) OR COALESCE(length("PUBL_PUBLIC") > 50, FALSE) OR COALESCE(length("UNIT_INDEX_BASE") > 8, FALSE) OR COALESCE(length("COMPILATION") > 50, FALSE) OR COALESCE(length("COVERAGE") > 50, FALSE) OR COALESCE(length("NAT_TITLE") > 50, FALSE) OR COALESCE(length("SOURCE_AGENCY") > 3, FALSE) OR COALESCE(length("SOURCE_PUB") > 50, FALSE) OR COALESCE(length("TITLE") > 100, FALSE) OR COALESCE(length("TITLE_COMPL") > 100, FALSE) OR COALESCE(length("UNIT") > 3, FALSE) THEN 'width'
         WHEN NOT EXISTS (SELECT 1 FROM rate_series s WHERE s.currency = l.CURRENCY) THEN 'currency'
         WHEN NOT COALESCE(regexp_full_match(l.TIME_PERIOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), FALSE)
              OR try_strptime(l.TIME_PERIOD, '%Y-%m-%d') IS NULL THEN 'date'
         WHEN (COALESCE(l.OBS_VALUE, '') <> '' AND NOT (regexp_full_match(l.OBS_VALUE, '-?[0-9]+(\.[0-9]{0,6})?')
                 AND TRY_CAST(l.OBS_VALUE AS DECIMAL(18,6)) IS NOT NULL))
           OR (COALESCE(l.DECIMALS, '') <> '' AND NOT regexp_full_match(l.DECIMALS, '-?[0-9]+'))
           OR (COALESCE(l.UNIT_MULT, '') <> '' AND NOT regexp_full_match(l.UNIT_MULT, '-?[0-9]+')) THEN 'number'
         WHEN EXISTS (SELECT 1 FROM dups d WHERE d.file_id = l.file_id AND d.CURRENCY = l.CURRENCY
                      AND d.TIME_PERIOD = l.TIME_PERIOD) THEN 'duplicate'
    END AS error
  FROM lines l
), ranked AS (
  SELECT p.CURRENCY AS currency, CAST(strptime(p.TIME_PERIOD, '%Y-%m-%d') AS DATE) AS time_period, p.KEY AS series_key,
    CASE WHEN regexp_full_match(p.OBS_VALUE, '-?[0-9]+(\.[0-9]{0,6})?') THEN TRY_CAST(p.OBS_VALUE AS DECIMAL(18,6)) END AS obs_value,
    NULLIF(p.OBS_STATUS, '') AS obs_status, p.file_id, p.line_no,
    ROW_NUMBER() OVER (PARTITION BY p.CURRENCY, p.TIME_PERIOD ORDER BY f.landed_at DESC NULLS LAST, p.file_id DESC, p.line_no DESC) AS rn
  FROM flagged p LEFT JOIN obs_files f ON f.file_id = p.file_id
  WHERE p.error IS NULL OR p.error = 'duplicate'
)
SELECT currency, time_period, series_key, obs_value, obs_status, file_id, line_no FROM ranked WHERE rn = 1

), src AS (SELECT * FROM latest WHERE series_key IN (SELECT series_key FROM rate_series WHERE is_active))
SELECT s.currency, s.time_period,
  CASE WHEN d.currency IS NULL THEN 'new' ELSE 'revised' END AS change,
  d.obs_value AS store_value, s.obs_value AS landed_value, d.obs_status AS store_status, s.obs_status AS landed_status,
  s.file_id
FROM src s LEFT JOIN daily_rates d ON d.currency = s.currency AND d.time_period = s.time_period
WHERE d.currency IS NULL OR d.obs_value IS DISTINCT FROM s.obs_value OR d.obs_status IS DISTINCT FROM s.obs_status
