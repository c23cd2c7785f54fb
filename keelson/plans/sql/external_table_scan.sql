-- Person rows from the newest mapped cells, key read as a 32-bit integer.
WITH cells AS (SELECT * FROM person_cells), newest AS (
  SELECT row_key,
         arg_max(value, version) FILTER (WHERE qualifier = 'name') AS name,
         arg_max(value, version) FILTER (WHERE qualifier = 'age') AS age_text,
         arg_max(value, version) FILTER (WHERE qualifier = 'dob') AS dob
  FROM cells WHERE family = 'personal_data' AND qualifier IN ('name', 'age', 'dob')
  GROUP BY row_key
)
SELECT CASE WHEN regexp_full_match(row_key, '[+-]?[0-9]+') THEN try_cast(row_key AS INTEGER) END AS id, name, CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN try_cast(age_text AS INTEGER) END AS age, dob FROM newest
