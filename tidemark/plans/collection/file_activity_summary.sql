-- Totals per log file.
SELECT file_name, count(*) AS documents, count(*) FILTER (severity IN ('ERROR', 'FATAL')) AS error_documents,
       min(indexed_at) AS first_indexed_at, max(indexed_at) AS last_indexed_at,
       first(message ORDER BY doc_version DESC, id DESC) AS last_message
FROM log_docs
WHERE file_name IS NOT NULL
GROUP BY file_name
