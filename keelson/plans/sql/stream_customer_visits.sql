-- Runs of a producer key's valid sales messages with no pause over 30 minutes, from single messages in order.
WITH starts AS (
  SELECT "partition", MIN(start_offset) AS start_offset FROM offset_log
  WHERE query_name = 'sales_counters' AND topic = 'sales' AND batch_id = 0 GROUP BY "partition"
), msgs AS (
  SELECT DISTINCT ON (t."partition", t."offset") t.* FROM topic_messages t JOIN starts s USING ("partition")
  WHERE t.topic = 'sales' AND t."offset" >= s.start_offset
), parsed AS (
  SELECT m.*, try(decode(m.value)) AS txt,
         list_transform(regexp_extract_all(',' || try(decode(m.value)), ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda x: nullif(replace(regexp_replace(x, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"'), '')) AS fl
  FROM msgs m
), sales AS (
  SELECT "partition", "offset", "timestamp", key, fl[4] AS product, txt, len(fl) AS n_fields,
         CASE WHEN regexp_full_match(fl[5], '[+-]?[0-9]+') THEN try_cast(fl[5] AS INTEGER) END AS cnt
  FROM parsed WHERE key IS NOT NULL AND fl[1] IS NOT NULL AND fl[2] IS NOT NULL AND fl[3] IS NOT NULL AND fl[4] IS NOT NULL
), valid AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE, true) AS starts FROM sales
  WHERE txt IS NOT NULL AND n_fields = 5 AND cnt IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY "timestamp", "partition", "offset")
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS visit FROM valid
)
SELECT key, min("timestamp") AS visit_start, max("timestamp") AS visit_end, count(*) AS messages,
       count(DISTINCT product) AS products, CAST(sum(cnt) AS BIGINT) AS cnt
FROM numbered GROUP BY key, visit
