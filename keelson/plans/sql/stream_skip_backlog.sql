-- Sales messages at or after the first-start offsets, one per id.
WITH starts AS (
  SELECT "partition", MIN(start_offset) AS start_offset FROM offset_log
  WHERE query_name = 'sales_counters' AND topic = 'sales' AND batch_id = 0 GROUP BY "partition"
)
SELECT DISTINCT t."partition", t."offset", t."timestamp"
FROM topic_messages t JOIN starts s USING ("partition")
WHERE t.topic = 'sales' AND t."offset" >= s.start_offset
