-- Closed versions, their mean length and active versions per job title.
WITH valid_rows AS (
  SELECT emp_id, employee_name, designation, try_cast(eff_start_date AS DATE) AS eff_start_date, change_id
  FROM staff_history WHERE emp_id IS NOT NULL AND eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL
  UNION ALL
  SELECT emp_id, employee_name, designation, try_cast(eff_start_date AS DATE) AS eff_start_date, change_id
  FROM staff_changes WHERE emp_id IS NOT NULL AND eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL
), ordered AS (
  SELECT *, LEAD(eff_start_date) OVER (PARTITION BY emp_id ORDER BY eff_start_date, change_id) AS next_start
  FROM valid_rows
), merged AS (
  SELECT emp_id, employee_name, designation, eff_start_date,
         COALESCE(next_start, DATE '2099-12-31') AS eff_end_date, next_start IS NULL AS is_active, change_id
  FROM ordered
)
SELECT designation,
       COUNT(*) FILTER (WHERE NOT is_active) AS closed_versions,
       AVG(CAST(eff_end_date - eff_start_date AS DOUBLE)) FILTER (WHERE NOT is_active) AS avg_days,
       COUNT(*) FILTER (WHERE is_active) AS active_versions
FROM merged GROUP BY designation
