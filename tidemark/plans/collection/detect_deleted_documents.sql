-- Documents that the snapshot lacks although it has read their shard past their newest change.
WITH newest AS (
    SELECT * FROM doc_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version DESC, shard DESC) = 1
)
SELECT id, shard, doc_version, file_name, time_stamp
FROM newest n
WHERE id NOT IN (SELECT id FROM log_docs)
  AND doc_version <= (SELECT max(s.doc_version) FROM log_docs s WHERE s.shard = n.shard)
