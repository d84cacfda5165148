-- Store after the daily load: each active series replaced by its newest file when it is clean.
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
), parsed AS (
SELECT file_id, line_no, KEY AS series_key, CURRENCY AS currency,
  CASE WHEN regexp_full_match(TIME_PERIOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(TIME_PERIOD, '%Y-%m-%d') AS DATE) END AS time_period,
  CASE WHEN regexp_full_match(OBS_VALUE, '-?[0-9]+(\.[0-9]{0,6})?') THEN TRY_CAST(OBS_VALUE AS DECIMAL(18,6)) END AS obs_value,
  NULLIF(OBS_STATUS, '') AS obs_status, error
FROM flagged
), newest AS (
  SELECT requested_key, file_id FROM (
    SELECT requested_key, file_id, ROW_NUMBER() OVER (PARTITION BY requested_key ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM obs_files) WHERE rn = 1
    AND requested_key IN (SELECT series_key FROM rate_series WHERE is_active)
), clean AS (
  SELECT n.requested_key, n.file_id FROM newest n
  WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.file_id = n.file_id AND p.error IS NOT NULL)
)
SELECT currency, time_period, series_key, obs_value, obs_status FROM daily_rates
WHERE series_key NOT IN (SELECT requested_key FROM clean)
UNION ALL
SELECT rtrim(p.currency), p.time_period, p.series_key, p.obs_value, p.obs_status
FROM parsed p JOIN clean c ON c.file_id = p.file_id
