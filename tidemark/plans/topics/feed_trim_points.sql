-- Each shard's oldest change that a topic awaits, and the number of changes before it.
WITH needed AS (
    SELECT c.shard, c.doc_version AS keep_from, t.topic_id AS held_by
    FROM doc_changes c
    JOIN topics t
      ON (t.file_prefix IS NULL OR starts_with(c.file_name, t.file_prefix))
     AND (t.severity IS NULL OR c.severity = t.severity)
     AND (t.needle IS NULL OR contains(c.message, t.needle))
    LEFT JOIN topic_cursors p ON p.topic_id = t.topic_id AND p.shard = c.shard
    WHERE c.doc_version > coalesce(p.cursor_version, 1)
    QUALIFY row_number() OVER (PARTITION BY c.shard ORDER BY c.doc_version, t.topic_id) = 1
)
SELECT shard, keep_from, held_by, count(DISTINCT doc_version) AS changes,
       count(DISTINCT doc_version) FILTER (keep_from IS NULL OR doc_version < keep_from) AS trimmable
FROM doc_changes LEFT JOIN needed USING (shard)
GROUP BY ALL
