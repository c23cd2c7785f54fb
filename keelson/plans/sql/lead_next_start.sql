-- Next stored start per version, valid starts only.
SELECT emp_id, change_id, try_cast(eff_start_date AS DATE) AS eff_start_date,
       LEAD(try_cast(eff_start_date AS DATE)) OVER (PARTITION BY emp_id ORDER BY try_cast(eff_start_date AS DATE), change_id) AS next_start
FROM staff_history WHERE eff_start_date IS NOT NULL AND regexp_full_match(eff_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(eff_start_date, 1, 4) <> '0000' AND try_cast(eff_start_date AS DATE) IS NOT NULL
