-- The documents of pending files.
SELECT d.id, file_name, message, time_stamp, replay,
       (indexing IN ('0', '')) IS TRUE AS redo_indexing, (persistence IN ('0', '')) IS TRUE AS redo_persistence
FROM log_docs d JOIN replay_tracker t ON t.id = d.file_name
WHERE (indexing IN ('0', '') OR persistence IN ('0', ''))
