-- Changes per hour of logging and severity.
WITH timed AS (
    SELECT severity,
           CASE WHEN regexp_full_match(time_stamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                     AND time_stamp NOT LIKE '0000%'
                THEN TRY_CAST(regexp_replace(time_stamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - to_hours(coalesce(TRY_CAST(regexp_extract(time_stamp, '([+-]\d\d):\d\d$', 1) AS INTEGER), 0))
                     - to_minutes(coalesce(TRY_CAST(regexp_replace(time_stamp, '^.*([+-])\d\d:(\d\d)$', '\1\2') AS INTEGER), 0))
           END AS logged_at
    FROM (SELECT DISTINCT * FROM doc_changes)
)
SELECT date_trunc('hour', logged_at) AS hour_start,
       CASE WHEN severity IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') THEN severity ELSE 'OTHER' END AS severity_class,
       count(*) AS changes
FROM timed
WHERE logged_at IS NOT NULL
GROUP BY ALL
