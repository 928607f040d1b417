-- The files whose indexing flag and documents disagree.
WITH held AS (
    SELECT file_name, count(*) AS documents FROM log_docs WHERE file_name IS NOT NULL GROUP BY file_name
)
SELECT id AS file_name, 'done_but_absent' AS finding, indexing, 0::BIGINT AS documents
FROM replay_tracker WHERE indexing = '1' AND id NOT IN (SELECT file_name FROM held)
UNION ALL
SELECT id, 'pending_but_present', indexing, documents
FROM replay_tracker JOIN held ON file_name = id WHERE indexing IN ('0', '')
UNION ALL
SELECT file_name, 'untracked', NULL, documents FROM held WHERE file_name NOT IN (SELECT id FROM replay_tracker)
