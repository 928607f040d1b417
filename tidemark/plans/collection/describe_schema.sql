-- Each column of the collection with its place, its Spark type and its non-null rows.
SELECT 'id' AS column_name, 1 AS column_no, 'string' AS data_type, count(id) AS filled_docs FROM log_docs
UNION ALL SELECT 'doc_version', 2, 'bigint', count(doc_version) FROM log_docs
UNION ALL SELECT 'shard', 3, 'string', count(shard) FROM log_docs
UNION ALL SELECT 'indexed_at', 4, 'timestamp_ntz', count(indexed_at) FROM log_docs
UNION ALL SELECT 'file_name', 5, 'string', count(file_name) FROM log_docs
UNION ALL SELECT 'message', 6, 'string', count(message) FROM log_docs
UNION ALL SELECT 'time_stamp', 7, 'string', count(time_stamp) FROM log_docs
UNION ALL SELECT 'severity', 8, 'string', count(severity) FROM log_docs
UNION ALL SELECT 'host', 9, 'string', count(host) FROM log_docs
UNION ALL SELECT 'elapsed_ms', 10, 'double', count(elapsed_ms) FROM log_docs
UNION ALL SELECT 'tags', 11, 'array<string>', count(tags) FROM log_docs
UNION ALL SELECT 'http', 12, 'struct<status:int,size_bytes:bigint,cached:boolean>', count(http) FROM log_docs
