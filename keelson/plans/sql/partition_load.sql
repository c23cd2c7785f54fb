-- Per topic partition: messages, share, distinct keys, hottest key.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", key FROM topic_messages),
per_key AS (SELECT topic, "partition", key, COUNT(*) AS n FROM m GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key) AS rk
  FROM per_key WHERE key IS NOT NULL
), per_part AS (
  SELECT topic, "partition", SUM(n) AS messages, COUNT(key) AS keys FROM per_key GROUP BY 1, 2
)
SELECT p.topic, p."partition", CAST(p.messages AS BIGINT) AS messages,
       CAST(p.messages AS DOUBLE) / SUM(p.messages) OVER (PARTITION BY p.topic) AS share,
       p.keys, r.key AS top_key, COALESCE(r.n, 0) AS top_key_messages
FROM per_part p LEFT JOIN ranked r ON r.topic = p.topic AND r."partition" = p."partition" AND r.rk = 1
