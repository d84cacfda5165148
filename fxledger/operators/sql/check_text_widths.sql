-- Text values longer than their column width.
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'KEY' AS column_name, CAST(length("KEY") AS INTEGER) AS value_length, 20 AS width FROM (SELECT DISTINCT file_id, line_no, "KEY" FROM obs_landed) WHERE length("KEY") > 20
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'FREQ' AS column_name, CAST(length("FREQ") AS INTEGER) AS value_length, 1 AS width FROM (SELECT DISTINCT file_id, line_no, "FREQ" FROM obs_landed) WHERE length("FREQ") > 1
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'CURRENCY' AS column_name, CAST(length("CURRENCY") AS INTEGER) AS value_length, 3 AS width FROM (SELECT DISTINCT file_id, line_no, "CURRENCY" FROM obs_landed) WHERE length("CURRENCY") > 3
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'CURRENCY_DENOM' AS column_name, CAST(length("CURRENCY_DENOM") AS INTEGER) AS value_length, 3 AS width FROM (SELECT DISTINCT file_id, line_no, "CURRENCY_DENOM" FROM obs_landed) WHERE length("CURRENCY_DENOM") > 3
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'EXR_TYPE' AS column_name, CAST(length("EXR_TYPE") AS INTEGER) AS value_length, 4 AS width FROM (SELECT DISTINCT file_id, line_no, "EXR_TYPE" FROM obs_landed) WHERE length("EXR_TYPE") > 4
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'EXR_SUFFIX' AS column_name, CAST(length("EXR_SUFFIX") AS INTEGER) AS value_length, 1 AS width FROM (SELECT DISTINCT file_id, line_no, "EXR_SUFFIX" FROM obs_landed) WHERE length("EXR_SUFFIX") > 1
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'OBS_STATUS' AS column_name, CAST(length("OBS_STATUS") AS INTEGER) AS value_length, 1 AS width FROM (SELECT DISTINCT file_id, line_no, "OBS_STATUS" FROM obs_landed) WHERE length("OBS_STATUS") > 1
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'OBS_CONF' AS column_name, CAST(length("OBS_CONF") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "OBS_CONF" FROM obs_landed) WHERE length("OBS_CONF") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'OBS_PRE_BREAK' AS column_name, CAST(length("OBS_PRE_BREAK") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "OBS_PRE_BREAK" FROM obs_landed) WHERE length("OBS_PRE_BREAK") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'OBS_COM' AS column_name, CAST(length("OBS_COM") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "OBS_COM" FROM obs_landed) WHERE length("OBS_COM") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'TIME_FORMAT' AS column_name, CAST(length("TIME_FORMAT") AS INTEGER) AS value_length, 3 AS width FROM (SELECT DISTINCT file_id, line_no, "TIME_FORMAT" FROM obs_landed) WHERE length("TIME_FORMAT") > 3
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'BREAKS' AS column_name, CAST(length("BREAKS") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "BREAKS" FROM obs_landed) WHERE length("BREAKS") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'COLLECTION' AS column_name, CAST(length("COLLECTION") AS INTEGER) AS value_length, 1 AS width FROM (SELECT DISTINCT file_id, line_no, "COLLECTION" FROM obs_landed) WHERE length("COLLECTION") > 1
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'COMPILING_ORG' AS column_name, CAST(length("COMPILING_ORG") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "COMPILING_ORG" FROM obs_landed) WHERE length("COMPILING_ORG") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'DISS_ORG' AS column_name, CAST(length("DISS_ORG") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "DISS_ORG" FROM obs_landed) WHERE length("DISS_ORG") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'DOM_SER_IDS' AS column_name, CAST(length("DOM_SER_IDS") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "DOM_SER_IDS" FROM obs_landed) WHERE length("DOM_SER_IDS") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'PUBL_ECB' AS column_name, CAST(length("PUBL_ECB") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "PUBL_ECB" FROM obs_landed) WHERE length("PUBL_ECB") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'PUBL_MU' AS column_name, CAST(length("PUBL_MU") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "PUBL_MU" FROM obs_landed) WHERE length("PUBL_MU") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'PUBL_PUBLIC' AS column_name, CAST(length("PUBL_PUBLIC") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "PUBL_PUBLIC" FROM obs_landed) WHERE length("PUBL_PUBLIC") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'UNIT_INDEX_BASE' AS column_name, CAST(length("UNIT_INDEX_BASE") AS INTEGER) AS value_length, 8 AS width FROM (SELECT DISTINCT file_id, line_no, "UNIT_INDEX_BASE" FROM obs_landed) WHERE length("UNIT_INDEX_BASE") > 8
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'COMPILATION' AS column_name, CAST(length("COMPILATION") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "COMPILATION" FROM obs_landed) WHERE length("COMPILATION") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'COVERAGE' AS column_name, CAST(length("COVERAGE") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "COVERAGE" FROM obs_landed) WHERE length("COVERAGE") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'NAT_TITLE' AS column_name, CAST(length("NAT_TITLE") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "NAT_TITLE" FROM obs_landed) WHERE length("NAT_TITLE") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'SOURCE_AGENCY' AS column_name, CAST(length("SOURCE_AGENCY") AS INTEGER) AS value_length, 3 AS width FROM (SELECT DISTINCT file_id, line_no, "SOURCE_AGENCY" FROM obs_landed) WHERE length("SOURCE_AGENCY") > 3
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'SOURCE_PUB' AS column_name, CAST(length("SOURCE_PUB") AS INTEGER) AS value_length, 50 AS width FROM (SELECT DISTINCT file_id, line_no, "SOURCE_PUB" FROM obs_landed) WHERE length("SOURCE_PUB") > 50
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'TITLE' AS column_name, CAST(length("TITLE") AS INTEGER) AS value_length, 100 AS width FROM (SELECT DISTINCT file_id, line_no, "TITLE" FROM obs_landed) WHERE length("TITLE") > 100
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'TITLE_COMPL' AS column_name, CAST(length("TITLE_COMPL") AS INTEGER) AS value_length, 100 AS width FROM (SELECT DISTINCT file_id, line_no, "TITLE_COMPL" FROM obs_landed) WHERE length("TITLE_COMPL") > 100
UNION ALL
SELECT 'obs_landed' AS table_name, CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_ref, 'UNIT' AS column_name, CAST(length("UNIT") AS INTEGER) AS value_length, 3 AS width FROM (SELECT DISTINCT file_id, line_no, "UNIT" FROM obs_landed) WHERE length("UNIT") > 3
UNION ALL
SELECT 'catalog_lines', CAST(line_id AS VARCHAR), 'KEY', CAST(length("KEY") AS INTEGER), 30 FROM catalog_lines WHERE length("KEY") > 30
UNION ALL
SELECT 'catalog_lines', CAST(line_id AS VARCHAR), 'CURRENCY', CAST(length("CURRENCY") AS INTEGER), 3 FROM catalog_lines WHERE length("CURRENCY") > 3
UNION ALL
SELECT 'catalog_lines', CAST(line_id AS VARCHAR), 'TITLE', CAST(length("TITLE") AS INTEGER), 200 FROM catalog_lines WHERE length("TITLE") > 200
UNION ALL
SELECT 'catalog_lines', CAST(line_id AS VARCHAR), 'TITLE_COMPL', CAST(length("TITLE_COMPL") AS INTEGER), 300 FROM catalog_lines WHERE length("TITLE_COMPL") > 300
