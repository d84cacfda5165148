-- Every file beside every earlier file of its series, day by day.
WITH files AS (
  SELECT file_id, requested_key, COALESCE(period_start, DATE '1999-04-01') AS first, COALESCE(period_end, CAST(landed_at AS DATE)) AS last,
    ROW_NUMBER() OVER (PARTITION BY requested_key ORDER BY landed_at, file_id) AS place
  FROM obs_files
), lines AS (
  SELECT file_id, line_no, CASE WHEN regexp_full_match(TIME_PERIOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TIME_PERIOD AS DATE) END AS day,
    CASE WHEN regexp_full_match(OBS_VALUE, '-?[0-9]+(\.[0-9]{0,6})?') THEN TRY_CAST(OBS_VALUE AS DECIMAL(18,6)) END AS value,
    NULLIF(OBS_STATUS, '') AS status
  FROM obs_landed
), days AS (
  SELECT f.*, l.day, l.value, l.status FROM lines l JOIN files f USING (file_id) WHERE l.day IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY file_id, l.day ORDER BY line_no DESC) = 1
), earlier AS (
  SELECT f.file_id, d.day, arg_max({'value': d.value, 'status': d.status}, d.place) AS old
  FROM files f JOIN days d ON d.requested_key = f.requested_key AND d.place < f.place GROUP BY ALL
), compared AS (
  SELECT COALESCE(d.file_id, e.file_id) AS file_id, COALESCE(d.day, e.day) AS day, d.day IS NOT NULL AS here, e.day IS NOT NULL AS before,
    d.value IS DISTINCT FROM e.old.value OR d.status IS DISTINCT FROM e.old.status AS differs
  FROM days d FULL JOIN earlier e ON e.file_id = d.file_id AND e.day = d.day
)
SELECT f.file_id, f.requested_key, COUNT(*) FILTER (here AND NOT before) AS n_new, COUNT(*) FILTER (here AND before AND differs) AS n_revised,
  COUNT(*) FILTER (here AND before AND NOT differs) AS n_unchanged, MIN(day) FILTER (here AND before AND differs) AS first_revised_day,
  COUNT(*) FILTER (NOT here AND day BETWEEN first AND last) AS n_withdrawn, COUNT(*) FILTER (NOT here AND day NOT BETWEEN first AND last) AS n_outside
FROM files f LEFT JOIN compared c USING (file_id) GROUP BY ALL
