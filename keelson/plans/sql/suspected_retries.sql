-- Distinct messages sharing key, payload and timestamp within a topic partition.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE value IS NOT NULL)
SELECT topic, "partition", key, "timestamp", MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       COUNT(*) AS messages
FROM m GROUP BY topic, "partition", key, value, "timestamp" HAVING COUNT(*) >= 2
