-- Merged history without zero-length versions, runs of equal versions joined.
WITH valid_rows AS (
  SELECT emp_id, employee_name, designation, eff_start_date, change_id FROM staff_history
  UNION ALL
  SELECT emp_id, employee_name, designation, eff_start_date, change_id FROM staff_changes
), dated AS (
  SELECT emp_id, employee_name, designation, try_cast(eff_start_date AS DATE) AS eff_start_date, change_id
  FROM valid_rows
  WHERE emp_id IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000'
    AND try_cast(eff_start_date AS DATE) IS NOT NULL
), closed AS (
  SELECT *, LEAD(eff_start_date) OVER w AS next_start FROM dated
  WINDOW w AS (PARTITION BY emp_id ORDER BY eff_start_date, change_id, employee_name NULLS FIRST, designation NULLS FIRST)
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY eff_start_date) AS n FROM closed
  WHERE next_start IS NULL OR next_start <> eff_start_date
), marked AS (
  SELECT k.*, CASE WHEN p.emp_id IS NOT NULL AND k.employee_name IS NOT DISTINCT FROM p.employee_name
                    AND k.designation IS NOT DISTINCT FROM p.designation THEN 0 ELSE 1 END AS first
  FROM kept k LEFT JOIN kept p ON k.emp_id = p.emp_id AND k.n = p.n + 1
), runs AS (
  SELECT *, SUM(first) OVER (PARTITION BY emp_id ORDER BY n) AS run FROM marked
)
SELECT emp_id, arg_min(struct_pack(v := employee_name), n).v, arg_min(struct_pack(v := designation), n).v, MIN(eff_start_date),
       COALESCE(arg_max(struct_pack(v := next_start), n).v, DATE '2099-12-31'), arg_max(struct_pack(v := next_start), n).v IS NULL, arg_min(change_id, n)
FROM runs GROUP BY emp_id, run
