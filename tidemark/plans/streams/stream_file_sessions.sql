-- Each file's runs of changes that are at most 30 minutes apart.
WITH gaps AS (
    SELECT file_name, indexed_at, severity,
           indexed_at > lag(indexed_at) OVER (PARTITION BY file_name ORDER BY indexed_at) + INTERVAL 30 MINUTES AS after_gap
    FROM (SELECT DISTINCT * FROM doc_changes)
    WHERE file_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY file_name ORDER BY indexed_at) AS session_no FROM gaps
)
SELECT file_name, min(indexed_at) AS session_start, max(indexed_at) AS session_end, count(*) AS changes,
       count(*) FILTER (severity IN ('ERROR', 'FATAL')) AS errors
FROM numbered
GROUP BY file_name, session_no
