-- Every archived message once, all columns as stored.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages
