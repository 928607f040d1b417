-- All rows of both sides, with null for the fields that a side lacks.
SELECT 'snapshot' AS origin, file_name, message, time_stamp, NULL::VARCHAR AS id, NULL::VARCHAR AS severity FROM log_docs
UNION ALL
SELECT 'fresh', file_name, message, NULL, id, severity FROM doc_changes
