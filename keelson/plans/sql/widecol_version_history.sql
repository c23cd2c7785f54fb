-- Every state of a person in the cell store, values carried forward over all versions of the row.
WITH cells AS (
  SELECT * FROM person_cells WHERE family = 'personal_data' AND qualifier IN ('name', 'age', 'dob')
), moments AS (
  SELECT row_key, version, max(value) FILTER (WHERE qualifier = 'name') AS name,
         max(value) FILTER (WHERE qualifier = 'age') AS age, max(value) FILTER (WHERE qualifier = 'dob') AS dob
  FROM cells GROUP BY row_key, version
), filled AS (
  SELECT row_key, version, last_value(name IGNORE NULLS) OVER w AS name, last_value(age IGNORE NULLS) OVER w AS age_text,
         last_value(dob IGNORE NULLS) OVER w AS dob
  FROM moments WINDOW w AS (PARTITION BY row_key ORDER BY version ROWS UNBOUNDED PRECEDING)
), typed AS (
  SELECT row_key, version, name, dob,
         CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN try_cast(age_text AS INTEGER) END AS age
  FROM filled
), marked AS (
  SELECT *, row_number() OVER w > 1 AND lag(name) OVER w IS NOT DISTINCT FROM name AND lag(age) OVER w IS NOT DISTINCT FROM age
         AND lag(dob) OVER w IS NOT DISTINCT FROM dob AS same
  FROM typed WINDOW w AS (PARTITION BY row_key ORDER BY version)
), kept AS (
  SELECT *, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS following FROM marked WHERE NOT same
)
SELECT row_key AS id, name, age, dob, version AS eff_start, coalesce(following, 4102358400000) AS eff_end, following IS NULL AS is_active
FROM kept
