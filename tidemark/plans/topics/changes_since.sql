-- Every change past the topic's position.
SELECT DISTINCT c.shard, doc_version, id, file_name, message, time_stamp
FROM doc_changes c
LEFT JOIN topic_cursors p ON p.topic_id = 'archive_all' AND p.shard = c.shard
WHERE doc_version > coalesce(p.cursor_version, 1)
