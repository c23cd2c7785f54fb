-- Birth dates read strictly as dates.
SELECT id, dob AS dob_raw, CASE WHEN dob IS NOT NULL AND regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(dob, 1, 4) <> '0000' AND try_cast(dob AS DATE) IS NOT NULL THEN try_cast(dob AS DATE) END AS dob FROM people
