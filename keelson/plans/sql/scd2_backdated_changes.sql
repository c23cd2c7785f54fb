-- Valid changes starting before the employee's latest valid stored start.
WITH latest AS (
  SELECT emp_id, MAX(try_cast(eff_start_date AS DATE)) AS latest_stored_start
  FROM staff_history WHERE eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL GROUP BY emp_id
), c AS (
  SELECT DISTINCT change_id, emp_id, try_cast(eff_start_date AS DATE) AS eff_start_date, batch_id
  FROM staff_changes WHERE emp_id IS NOT NULL AND eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL
)
SELECT c.change_id, c.emp_id, c.eff_start_date, l.latest_stored_start,
       CAST(l.latest_stored_start - c.eff_start_date AS INTEGER) AS days_back, c.batch_id
FROM c JOIN latest l USING (emp_id) WHERE c.eff_start_date < l.latest_stored_start
