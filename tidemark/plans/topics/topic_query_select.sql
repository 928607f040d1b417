-- Uploads, timeouts and server errors, without debug lines and staging.
SELECT shard, doc_version, id, file_name, message, tags
FROM doc_changes
WHERE (starts_with(file_name, '/logs/upload/') OR contains(translate(message, 'TIMEOU', 'timeou'), 'timeout')
       OR http.status BETWEEN 500 AND 599)
  AND severity IS DISTINCT FROM 'DEBUG'
  AND NOT coalesce(list_contains(tags, 'staging'), false)
