-- Resume offset, pending and in-flight messages per partition of the stopped stream.
WITH log AS (
  SELECT * FROM offset_log WHERE query_name = 'sales_counters' AND topic = 'sales'
), resume AS (
  SELECT "partition", COALESCE(MAX(end_offset) FILTER (WHERE committed), MIN(start_offset) FILTER (WHERE batch_id = 0)) AS resume_offset
  FROM log GROUP BY "partition"
), ids AS (
  SELECT DISTINCT "partition", "offset" FROM topic_messages WHERE topic = 'sales'
), pending AS (
  SELECT i."partition", i."offset" FROM ids i JOIN resume r USING ("partition") WHERE i."offset" >= r.resume_offset
)
SELECT r."partition", r.resume_offset,
       (SELECT COUNT(*) FROM pending p WHERE p."partition" = r."partition") AS pending_messages,
       (SELECT COUNT(*) FROM pending p WHERE p."partition" = r."partition" AND EXISTS (
          SELECT 1 FROM log l WHERE NOT l.committed AND l."partition" = p."partition"
            AND p."offset" >= l.start_offset AND p."offset" < l.end_offset)) AS uncommitted_messages
FROM resume r
