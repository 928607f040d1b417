-- Every position after one page of 500 per topic and shard.
WITH page AS (
    SELECT t.topic_id, c.shard, c.doc_version
    FROM (SELECT DISTINCT * FROM doc_changes) c
    JOIN topics t
      ON (t.file_prefix IS NULL OR starts_with(c.file_name, t.file_prefix))
     AND (t.severity IS NULL OR c.severity = t.severity)
     AND (t.needle IS NULL OR contains(c.message, t.needle))
    LEFT JOIN topic_cursors p ON p.topic_id = t.topic_id AND p.shard = c.shard
    WHERE c.doc_version > coalesce(p.cursor_version, 1)
    QUALIFY row_number() OVER (PARTITION BY t.topic_id, c.shard ORDER BY c.doc_version) <= 500
), taken AS (
    SELECT topic_id, shard, max(doc_version) AS highest, count(*) AS delivered FROM page GROUP BY ALL
)
SELECT topic_id, shard, coalesce(highest, cursor_version) AS cursor_version, coalesce(delivered, 0) AS delivered
FROM topic_cursors FULL JOIN taken USING (topic_id, shard)
