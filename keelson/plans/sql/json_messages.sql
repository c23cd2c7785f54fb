-- JSON sales messages parsed permissively (payloads are valid UTF-8 here).
WITH msgs AS (
  SELECT DISTINCT ON ("partition", "offset") * FROM topic_messages WHERE topic = 'sales_json'
), j0 AS (
  SELECT "partition", "offset", value,
         CASE WHEN COALESCE(json_valid(try(decode(value))), false) THEN try(decode(value)) END AS parsed_txt
  FROM msgs
), j AS (
  SELECT "partition", "offset", value, CASE WHEN json_type(parsed_txt) = 'OBJECT' THEN parsed_txt END AS txt,
         COALESCE(json_type(parsed_txt) = 'OBJECT', false) AS is_object
  FROM j0
), f AS (
  SELECT *,
    CASE WHEN is_object AND json_type(txt, '$."fname"') = 'VARCHAR' THEN json_extract_string(txt, '$."fname"') END AS fname,
    CASE WHEN is_object AND json_type(txt, '$."lname"') = 'VARCHAR' THEN json_extract_string(txt, '$."lname"') END AS lname,
    CASE WHEN is_object AND json_type(txt, '$."url"') = 'VARCHAR' THEN json_extract_string(txt, '$."url"') END AS url,
    CASE WHEN is_object AND json_type(txt, '$."product"') = 'VARCHAR' THEN json_extract_string(txt, '$."product"') END AS product,
    CASE WHEN is_object AND json_type(txt, '$."cnt"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(txt, '$."cnt"') AS INTEGER) END AS cnt,
    is_object AND (
      COALESCE(json_type(txt, '$."fname"') NOT IN ('VARCHAR', 'NULL'), false) OR
      COALESCE(json_type(txt, '$."lname"') NOT IN ('VARCHAR', 'NULL'), false) OR
      COALESCE(json_type(txt, '$."url"') NOT IN ('VARCHAR', 'NULL'), false) OR
      COALESCE(json_type(txt, '$."product"') NOT IN ('VARCHAR', 'NULL'), false) OR
      COALESCE(json_type(txt, '$."cnt"') <> 'NULL' AND try_cast(json_extract(txt, '$."cnt"') AS INTEGER) IS NULL, false) OR
      COALESCE(json_type(txt, '$."cnt"') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
    ) AS wrong_type
  FROM j
)
SELECT "partition", "offset", fname, lname, url, product, cnt,
       CASE WHEN value IS NULL THEN false ELSE (NOT is_object OR wrong_type) END AS corrupt
FROM f
