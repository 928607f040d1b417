-- The snapshot, and the deliveries that it does not cover.
SELECT 'snapshot' AS origin, id, shard, doc_version, file_name, message, time_stamp FROM log_docs
UNION ALL
SELECT CASE WHEN s.id IS NULL THEN 'new_document' ELSE 'update' END,
       c.id, c.shard, c.doc_version, c.file_name, c.message, c.time_stamp
FROM doc_changes c LEFT JOIN log_docs s ON s.id = c.id
WHERE s.id IS NULL OR c.doc_version > s.doc_version
