-- The failed lookups that match a file once case and surrounding blanks are ignored.
SELECT lookup_id, file_name, min(id) AS suggestion, count(*) AS candidates
FROM file_lookups JOIN replay_tracker ON lower(trim(id, ' ')) = lower(trim(file_name, ' '))
WHERE file_name NOT IN (SELECT id FROM replay_tracker)
GROUP BY lookup_id, file_name
