-- What waits for each topic in each shard of the feed.
WITH behind AS (
    SELECT t.topic_id, c.shard, count(*) AS changes, min(c.indexed_at) AS oldest_waiting_at
    FROM (SELECT DISTINCT * FROM doc_changes) c
    JOIN topics t
      ON (t.file_prefix IS NULL OR starts_with(c.file_name, t.file_prefix))
     AND (t.severity IS NULL OR c.severity = t.severity)
     AND (t.needle IS NULL OR contains(c.message, t.needle))
    LEFT JOIN topic_cursors p ON p.topic_id = t.topic_id AND p.shard = c.shard
    WHERE c.doc_version > coalesce(p.cursor_version, 1)
    GROUP BY ALL
), pairs AS (
    SELECT topic_id, unnest((SELECT list(DISTINCT shard) FROM doc_changes)) AS shard FROM topics
)
SELECT topic_id, shard, coalesce(cursor_version, 1) AS cursor_version, coalesce(changes, 0) AS waiting,
       oldest_waiting_at, (waiting + 499) // 500 AS polls_needed
FROM pairs LEFT JOIN topic_cursors USING (topic_id, shard) LEFT JOIN behind USING (topic_id, shard)
