-- Each change, valid until its document's next one.
SELECT id, row_number() OVER versions AS version_no, shard, doc_version, indexed_at AS valid_from,
       lead(indexed_at) OVER versions AS valid_to, lead(doc_version) OVER versions IS NULL AS is_current,
       message, time_stamp, severity
FROM (SELECT DISTINCT * FROM doc_changes)
WINDOW versions AS (PARTITION BY id ORDER BY doc_version, shard)
