-- The first ten lines and the first ten repeated lines of each landed file.
WITH lines AS (SELECT DISTINCT * FROM obs_landed),
seen AS (
  SELECT *, MIN(line_no) OVER (PARTITION BY file_id, "KEY", "FREQ", "CURRENCY", "CURRENCY_DENOM", "EXR_TYPE", "EXR_SUFFIX", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "OBS_CONF", "OBS_PRE_BREAK", "OBS_COM", "TIME_FORMAT", "BREAKS", "COLLECTION", "COMPILING_ORG", "DISS_ORG", "DOM_SER_IDS", "PUBL_ECB", "PUBL_MU", "PUBL_PUBLIC", "UNIT_INDEX_BASE", "COMPILATION", "COVERAGE", "DECIMALS", "NAT_TITLE", "SOURCE_AGENCY", "SOURCE_PUB", "TITLE", "TITLE_COMPL", "UNIT", "UNIT_MULT") AS first_line FROM lines
), sections AS (
  SELECT 'first' AS section, * FROM seen
  UNION ALL SELECT 'repeated', * FROM seen WHERE line_no > first_line
), placed AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY file_id, section ORDER BY line_no) AS INTEGER) AS position FROM sections
)
SELECT file_id, section, position, line_no, "KEY", "FREQ", "CURRENCY", "CURRENCY_DENOM", "EXR_TYPE", "EXR_SUFFIX", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "OBS_CONF", "OBS_PRE_BREAK", "OBS_COM", "TIME_FORMAT", "BREAKS", "COLLECTION", "COMPILING_ORG", "DISS_ORG", "DOM_SER_IDS", "PUBL_ECB", "PUBL_MU", "PUBL_PUBLIC", "UNIT_INDEX_BASE", "COMPILATION", "COVERAGE", "DECIMALS", "NAT_TITLE", "SOURCE_AGENCY", "SOURCE_PUB", "TITLE", "TITLE_COMPL", "UNIT", "UNIT_MULT"
FROM placed WHERE position <= 10
