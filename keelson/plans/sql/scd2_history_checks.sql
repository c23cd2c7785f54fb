-- Stored-history problems per employee.
WITH h AS (
  SELECT emp_id, change_id,
         CASE WHEN eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL THEN try_cast(eff_start_date AS DATE) END AS s,
         CASE WHEN eff_end_date IS NOT NULL AND regexp_full_match(eff_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_end_date, 1, 4) <> '0000' AND try_cast(eff_end_date AS DATE) IS NOT NULL THEN try_cast(eff_end_date AS DATE) END AS e
  FROM staff_history
), dated AS (
  SELECT *, LEAD(s) OVER (PARTITION BY emp_id ORDER BY s, change_id) AS nxt FROM h WHERE s IS NOT NULL
), flags AS (
  SELECT emp_id, (e IS NULL) AS bad, COALESCE(e < nxt, false) AS gap, COALESCE(e > nxt, false) AS overlap,
         COALESCE(e = s, false) AS zero, COALESCE(e = DATE '2099-12-31', false) AS open FROM dated
  UNION ALL
  SELECT emp_id, true, false, false, false, false FROM h WHERE s IS NULL
), per_key AS (
  SELECT emp_id, COUNT(*) AS versions,
         CAST(SUM(CASE WHEN gap THEN 1 ELSE 0 END) AS BIGINT) AS gaps,
         CAST(SUM(CASE WHEN overlap THEN 1 ELSE 0 END) AS BIGINT) AS "overlaps",
         CAST(SUM(CASE WHEN zero THEN 1 ELSE 0 END) AS BIGINT) AS zero_length,
         CAST(SUM(CASE WHEN open THEN 1 ELSE 0 END) AS BIGINT) AS open_versions,
         CAST(SUM(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS bad_dates
  FROM flags GROUP BY emp_id
)
SELECT * FROM per_key
WHERE gaps > 0 OR "overlaps" > 0 OR zero_length > 0 OR bad_dates > 0 OR open_versions <> 1
