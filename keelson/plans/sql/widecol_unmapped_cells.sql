-- Cells outside the person mapping, per family and qualifier.
SELECT family, qualifier, COUNT(*) AS cells, COUNT(DISTINCT row_key) AS row_keys
FROM person_cells
WHERE NOT (family = 'personal_data' AND qualifier IN ('name', 'age', 'dob'))
GROUP BY 1, 2
