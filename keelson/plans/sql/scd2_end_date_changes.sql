-- Stored versions whose end date the merge rewrites, and how.
WITH valid_rows AS (
  SELECT emp_id, change_id, try_cast(eff_start_date AS DATE) AS s, eff_end_date AS stored, false AS is_new
  FROM staff_history WHERE emp_id IS NOT NULL AND eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL
  UNION ALL
  SELECT emp_id, change_id, try_cast(eff_start_date AS DATE) AS s, NULL AS stored, true AS is_new
  FROM staff_changes WHERE emp_id IS NOT NULL AND eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL
), ordered AS (
  SELECT *, LEAD(s) OVER (PARTITION BY emp_id ORDER BY s, change_id) AS nxt FROM valid_rows
), m AS (
  SELECT emp_id, change_id, s, stored, is_new, COALESCE(nxt, DATE '2099-12-31') AS new_end,
         CASE WHEN stored IS NOT NULL AND regexp_full_match(stored, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(stored, 1, 4) <> '0000' AND try_cast(stored AS DATE) IS NOT NULL THEN try_cast(stored AS DATE) END AS was
  FROM ordered
), c AS (
  SELECT emp_id, change_id, s AS eff_start_date, stored AS stored_end_date, new_end AS new_end_date,
         CASE WHEN was IS NULL THEN 'repaired'
              WHEN was = DATE '2099-12-31' AND new_end <> DATE '2099-12-31' THEN 'closed'
              WHEN was <> DATE '2099-12-31' AND new_end = DATE '2099-12-31' THEN 'reopened'
              WHEN was <> new_end THEN 'moved' END AS change
  FROM m WHERE NOT is_new
)
SELECT * FROM c WHERE change IS NOT NULL
