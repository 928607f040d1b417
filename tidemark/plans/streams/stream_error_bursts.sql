-- The ten-minute windows, five minutes apart, in which a file has ten errors or more.
WITH windowed AS (
    SELECT file_name, time_bucket(INTERVAL 5 MINUTES, indexed_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM doc_changes)
    WHERE severity IN ('ERROR', 'FATAL') AND file_name IS NOT NULL
)
SELECT file_name, window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS errors
FROM windowed
GROUP BY ALL
HAVING count(*) >= 10
