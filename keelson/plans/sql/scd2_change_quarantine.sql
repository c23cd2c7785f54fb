-- Rejected change rows, one per change id.
SELECT DISTINCT change_id, emp_id, eff_start_date, batch_id,
       CASE WHEN emp_id IS NULL THEN 'missing_emp_id' ELSE 'bad_start_date' END AS reason
FROM staff_changes
WHERE emp_id IS NULL OR NOT COALESCE(eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL, false)
