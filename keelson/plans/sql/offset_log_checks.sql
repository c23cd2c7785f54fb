-- Offset-chain checks per query, topic and partition of a progress log.
WITH o AS (
  SELECT *, LAG(end_offset) OVER (PARTITION BY query_name, topic, "partition" ORDER BY batch_id) AS prev_end,
         MIN(batch_id) FILTER (WHERE NOT committed) OVER (PARTITION BY query_name, topic, "partition") AS first_uncommitted
  FROM offset_log
)
SELECT query_name, topic, "partition", COUNT(*) AS batches,
       arg_min(start_offset, batch_id) AS first_start, arg_max(end_offset, batch_id) AS last_end,
       COUNT(*) FILTER (WHERE prev_end IS NOT NULL AND start_offset <> prev_end) AS breaks,
       COUNT(*) FILTER (WHERE NOT committed) AS uncommitted,
       COUNT(*) FILTER (WHERE committed AND batch_id > first_uncommitted) AS committed_after
FROM o GROUP BY 1, 2, 3
