-- Each change once.
SELECT DISTINCT shard, doc_version, id, indexed_at, file_name, message, time_stamp FROM doc_changes
