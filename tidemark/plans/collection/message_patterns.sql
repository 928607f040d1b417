-- Totals per first line, with every word that holds a digit masked.
SELECT regexp_replace(regexp_extract(message, '^[^\r\n]*'), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern,
       count(*) AS documents, count(DISTINCT file_name) AS files,
       count(*) FILTER (severity IN ('ERROR', 'FATAL')) AS error_documents, min(indexed_at) AS first_indexed_at
FROM log_docs
WHERE message IS NOT NULL
GROUP BY pattern
