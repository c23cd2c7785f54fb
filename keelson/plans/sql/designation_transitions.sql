-- Consecutive job-title pairs within an employee, by start then change id.
WITH valid_rows AS (
  SELECT emp_id, employee_name, designation, try_cast(eff_start_date AS DATE) AS eff_start_date, change_id
  FROM staff_history WHERE emp_id IS NOT NULL AND eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL
  UNION ALL
  SELECT emp_id, employee_name, designation, try_cast(eff_start_date AS DATE) AS eff_start_date, change_id
  FROM staff_changes WHERE emp_id IS NOT NULL AND eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL
), n AS (
  SELECT designation, LEAD(designation) OVER w AS to_designation, LEAD(change_id) OVER w AS nxt_change
  FROM valid_rows WINDOW w AS (PARTITION BY emp_id ORDER BY eff_start_date, change_id, designation)
)
SELECT designation AS from_designation, to_designation, COUNT(*) AS transitions
FROM n WHERE nxt_change IS NOT NULL GROUP BY 1, 2
