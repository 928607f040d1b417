-- Saved positions without a topic or shard or beyond the feed, and topics that lack one in a shard.
WITH newest AS (
    SELECT shard, max(doc_version) AS newest_version FROM doc_changes GROUP BY shard
), saved AS (
    SELECT topic_id, shard, cursor_version, newest_version,
           CASE WHEN topic_id NOT IN (SELECT topic_id FROM topics) THEN 'unknown_topic'
                WHEN newest_version IS NULL THEN 'unknown_shard'
                WHEN cursor_version > newest_version THEN 'ahead_of_feed'
           END AS problem
    FROM topic_cursors LEFT JOIN newest USING (shard)
), pairs AS (
    SELECT topic_id, unnest((SELECT list(shard) FROM newest)) AS shard FROM topics
)
SELECT * FROM saved WHERE problem IS NOT NULL
UNION ALL
SELECT topic_id, shard, NULL, newest_version, 'no_position'
FROM pairs JOIN newest USING (shard) ANTI JOIN topic_cursors USING (topic_id, shard)
