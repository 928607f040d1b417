-- The snapshot's row of each document against the feed's newest.
WITH newest AS (
    SELECT * FROM doc_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version DESC, shard DESC) = 1
)
SELECT coalesce(s.id, f.id) AS id, s.doc_version AS snapshot_version, f.doc_version AS feed_version,
       CASE WHEN f.id IS NULL THEN 'snapshot_only'
            WHEN s.id IS NULL THEN 'feed_only'
            WHEN s.doc_version > f.doc_version THEN 'snapshot_ahead'
            WHEN s.doc_version < f.doc_version THEN 'feed_ahead'
            WHEN s.file_name IS NOT DISTINCT FROM f.file_name AND s.message IS NOT DISTINCT FROM f.message
                 AND s.time_stamp IS NOT DISTINCT FROM f.time_stamp THEN 'same'
            ELSE 'content_differs'
       END AS verdict
FROM log_docs s FULL JOIN newest f ON s.id = f.id
