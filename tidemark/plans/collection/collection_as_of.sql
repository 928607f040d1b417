-- Each document's highest version among the rows indexed by the moment.
SELECT id, doc_version, shard, indexed_at, file_name, message, time_stamp, severity
FROM (SELECT *, false AS from_feed FROM log_docs UNION ALL SELECT *, true FROM doc_changes)
WHERE indexed_at <= TIMESTAMP '2024-01-15 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version DESC, from_feed DESC, shard DESC) = 1
