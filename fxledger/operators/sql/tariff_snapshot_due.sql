-- Whether a tariff snapshot is due on 2026-12-31.
SELECT CAST(CASE WHEN COUNT(*) = 0 THEN 1
  WHEN last_day(DATE '2026-12-31') = DATE '2026-12-31'
   AND COUNT(CASE WHEN asof_date = DATE '2026-12-31' THEN 1 END) = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_due
FROM tariff_monthly
