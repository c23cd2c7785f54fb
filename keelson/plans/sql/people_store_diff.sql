-- Ids in only one of the person table and the store, or with differing fields.
WITH cells AS (SELECT * FROM person_cells), newest AS (
  SELECT row_key,
         arg_max(value, version) FILTER (WHERE qualifier = 'name') AS name,
         arg_max(value, version) FILTER (WHERE qualifier = 'age') AS age_text,
         arg_max(value, version) FILTER (WHERE qualifier = 'dob') AS dob
  FROM cells WHERE family = 'personal_data' AND qualifier IN ('name', 'age', 'dob')
  GROUP BY row_key
),
store AS (SELECT row_key AS id, name, CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN try_cast(age_text AS INTEGER) END AS age, dob FROM newest),
rdb AS (SELECT DISTINCT ON (id) CAST(id AS VARCHAR) AS id, name, age, dob FROM people),
j AS (
  SELECT COALESCE(r.id, s.id) AS id, r.id IS NOT NULL AS in_rdb, s.id IS NOT NULL AS in_store,
         r.name IS DISTINCT FROM s.name AS nd, r.age IS DISTINCT FROM CAST(s.age AS BIGINT) AS ad,
         r.dob IS DISTINCT FROM s.dob AS dd
  FROM rdb r FULL OUTER JOIN store s ON r.id = s.id
)
SELECT id,
       CASE WHEN NOT in_store THEN 'only_rdb' WHEN NOT in_rdb THEN 'only_store' ELSE 'differs' END AS status,
       CASE WHEN in_rdb AND in_store THEN nd END AS name_differs,
       CASE WHEN in_rdb AND in_store THEN ad END AS age_differs,
       CASE WHEN in_rdb AND in_store THEN dd END AS dob_differs
FROM j WHERE NOT in_rdb OR NOT in_store OR nd OR ad OR dd
