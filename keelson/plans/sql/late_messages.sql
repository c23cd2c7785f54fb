-- Messages more than an hour older than the newest earlier message of their partition.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM topic_messages),
w AS (
  SELECT *, MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM m
)
SELECT topic, "partition", "offset", "timestamp", newest_before,
       (epoch_us(newest_before) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM w WHERE (epoch_us(newest_before) - epoch_us("timestamp")) / 1e6 > 3600
