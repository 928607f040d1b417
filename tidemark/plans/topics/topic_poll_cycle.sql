-- The next 500 matching changes of each shard.
WITH waiting AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.shard ORDER BY c.doc_version) AS place
    FROM (SELECT DISTINCT * FROM doc_changes) c
    LEFT JOIN topic_cursors p ON p.topic_id = 'info_lines' AND p.shard = c.shard
    WHERE c.doc_version > coalesce(p.cursor_version, 1) AND c.severity = 'INFO'
)
SELECT shard, doc_version, id, file_name, message, time_stamp, max(doc_version) OVER (PARTITION BY shard) AS new_cursor
FROM waiting
WHERE place <= 500
