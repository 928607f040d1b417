-- The keys whose best passed change the tracker does not hold.
WITH expected AS (
    SELECT coalesce(time_stamp, 'null') AS row_key, id, c.shard, doc_version
    FROM doc_changes c JOIN topic_cursors p ON p.topic_id = 'tracker_main' AND p.shard = c.shard
    WHERE doc_version > 1 AND doc_version <= cursor_version
    QUALIFY row_number() OVER (PARTITION BY coalesce(time_stamp, 'null') ORDER BY doc_version DESC, c.shard DESC) = 1
)
SELECT e.row_key,
       CASE WHEN s.row_key IS NULL THEN 'missing' WHEN s.doc_version IS NULL THEN 'unversioned' ELSE 'stale' END AS problem,
       e.id, e.shard, e.doc_version AS expected_version, s.doc_version AS stored_version
FROM expected e LEFT JOIN tracker_rows s ON s.row_key = e.row_key
WHERE s.doc_version IS NULL OR s.doc_version < e.doc_version
