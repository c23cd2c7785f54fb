-- One cell per mapped non-NULL person column.
WITH person_cells_written AS (
  SELECT DISTINCT * FROM (
    SELECT CAST(id AS VARCHAR) AS row_key, 'personal_data' AS family, 'name' AS qualifier, name AS value, CAST(1793491200000 AS BIGINT) AS version FROM people WHERE name IS NOT NULL
    UNION ALL
    SELECT CAST(id AS VARCHAR), 'personal_data', 'age', CAST(age AS VARCHAR), CAST(1793491200000 AS BIGINT) FROM people WHERE age BETWEEN -2147483648 AND 2147483647
    UNION ALL
    SELECT CAST(id AS VARCHAR), 'personal_data', 'dob', dob, CAST(1793491200000 AS BIGINT) FROM people WHERE dob IS NOT NULL
  )
)
SELECT * FROM person_cells_written
