-- Each request with its answer.
SELECT lookup_id, file_name, t.id IS NOT NULL AS is_found, replay
FROM file_lookups LEFT JOIN replay_tracker t ON t.id = file_name
