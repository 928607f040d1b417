WITH files AS (
    SELECT t.*, coalesce(documents, 0) AS documents,
        coalesce(in_range AND indexing IN ('0', ''), false) AS to_index,
        coalesce(in_range AND persistence IN ('0', ''), false) AS to_persist
    FROM (
        SELECT *, created_date > '2024-01-05 10:00:00' AND created_date < '2024-01-20 10:00:00' AS in_range
        FROM replay_tracker
    ) t
    LEFT JOIN (SELECT file_name, count(*) AS documents FROM log_docs GROUP BY file_name) ON id = file_name
)
SELECT id, replay, created_date,
    if(to_index AND documents > 0, '1', indexing) AS indexing,
    if(to_persist AND documents > 0, '1', persistence) AS persistence,
    CASE WHEN NOT (to_index OR to_persist) THEN 'not_selected' WHEN documents > 0 THEN 'replayed' ELSE 'no_documents' END
        AS outcome,
    if(to_index, documents, 0) AS sent_to_indexing,
    if(to_persist, documents, 0) AS sent_to_persistence
FROM files
