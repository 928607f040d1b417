-- The changes per exact set of matching topics.
WITH matched AS (
    SELECT coalesce(list(t.topic_id ORDER BY t.topic_id) FILTER (t.topic_id IS NOT NULL), []) AS topic_ids
    FROM (SELECT DISTINCT * FROM doc_changes) c
    LEFT JOIN topics t
      ON (t.file_prefix IS NULL OR starts_with(c.file_name, t.file_prefix))
     AND (t.severity IS NULL OR c.severity = t.severity)
     AND (t.needle IS NULL OR contains(c.message, t.needle))
    GROUP BY c.shard, c.doc_version
)
SELECT topic_ids, count(*) AS changes FROM matched GROUP BY topic_ids
