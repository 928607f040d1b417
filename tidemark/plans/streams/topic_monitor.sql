-- Every delivery past the start survives the way through JSON.
SELECT id, shard, doc_version, file_name, message, time_stamp, tags, http.status::BIGINT AS http_status
FROM doc_changes
WHERE doc_version > 1
