-- Message ids stored more than once.
SELECT topic, "partition", "offset", COUNT(*) AS copies
FROM topic_messages GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
