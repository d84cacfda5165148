-- Accepted catalogue lines (distinct over all text columns), flagging currencies on several lines.
WITH c AS (
  SELECT DISTINCT * EXCLUDE (line_id, fetched_at) FROM catalog_lines
  WHERE COALESCE(length(KEY) <= 30, TRUE) AND COALESCE(length(TITLE) <= 200, TRUE)
    AND COALESCE(length(TITLE_COMPL) <= 300, TRUE) AND COALESCE(regexp_full_match(CURRENCY, '[A-Z]{3}'), FALSE)
)
SELECT CURRENCY AS currency, KEY AS series_key, TITLE AS title, TITLE_COMPL AS title_compl,
  COUNT(*) OVER (PARTITION BY CURRENCY) > 1 AS dup_currency FROM c
