-- Whole-row repeats of the landed lines (all 34 columns, NULLs equal).
SELECT file_id, line_no, CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(*) - 1 AS BIGINT) AS extra_copies
FROM obs_landed GROUP BY file_id, line_no, KEY, FREQ, CURRENCY, CURRENCY_DENOM, EXR_TYPE, EXR_SUFFIX, TIME_PERIOD, OBS_VALUE, OBS_STATUS, OBS_CONF, OBS_PRE_BREAK, OBS_COM, TIME_FORMAT, BREAKS, COLLECTION, COMPILING_ORG, DISS_ORG, DOM_SER_IDS, PUBL_ECB, PUBL_MU, PUBL_PUBLIC, UNIT_INDEX_BASE, COMPILATION, COVERAGE, DECIMALS, NAT_TITLE, SOURCE_AGENCY, SOURCE_PUB, TITLE, TITLE_COMPL, UNIT, UNIT_MULT HAVING COUNT(*) > 1
