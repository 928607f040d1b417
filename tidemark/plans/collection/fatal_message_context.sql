-- The three lines before each fatal one, in its file's order of logging.
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_stamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                     AND time_stamp NOT LIKE '0000%'
                THEN TRY_CAST(regexp_replace(time_stamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - to_hours(coalesce(TRY_CAST(regexp_extract(time_stamp, '([+-]\d\d):\d\d$', 1) AS INTEGER), 0))
                     - to_minutes(coalesce(TRY_CAST(regexp_replace(time_stamp, '^.*([+-])\d\d:(\d\d)$', '\1\2') AS INTEGER), 0))
           END AS logged_at
    FROM log_docs
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY logged_at, id) AS place
    FROM timed
    WHERE logged_at IS NOT NULL AND file_name IS NOT NULL
)
SELECT f.id AS fatal_id, (f.place - c.place)::INTEGER AS lines_back, c.file_name, c.id, c.message, c.time_stamp
FROM placed f JOIN placed c ON c.file_name = f.file_name AND c.place BETWEEN f.place - 3 AND f.place - 1
WHERE f.severity = 'FATAL'
