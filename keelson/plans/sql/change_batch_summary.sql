-- Per change batch: rows, distinct changes, rejects, back-dated changes, new employees.
WITH latest AS (
  SELECT emp_id, MAX(try_cast(eff_start_date AS DATE)) AS latest_stored_start
  FROM staff_history WHERE eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL GROUP BY emp_id
), c AS (
  SELECT ch.*, (ch.emp_id IS NOT NULL AND COALESCE(ch.eff_start_date IS NOT NULL AND regexp_full_match(ch.eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(ch.eff_start_date, 1, 4) <> '0000' AND try_cast(ch.eff_start_date AS DATE) IS NOT NULL, false)) AS ok, l.latest_stored_start,
         ch.emp_id IN (SELECT emp_id FROM staff_history) AS known
  FROM staff_changes ch LEFT JOIN latest l USING (emp_id)
)
SELECT batch_id, COUNT(*) AS rows, COUNT(DISTINCT change_id) AS distinct_changes,
       COUNT(DISTINCT change_id) FILTER (WHERE NOT ok) AS quarantined,
       COUNT(DISTINCT change_id) FILTER (WHERE ok AND try_cast(eff_start_date AS DATE) < latest_stored_start) AS backdated,
       COUNT(DISTINCT emp_id) FILTER (WHERE ok AND NOT COALESCE(known, false)) AS new_employees
FROM c GROUP BY batch_id
