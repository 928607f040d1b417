-- The delays of each host's documents, at their first change.
WITH firsts AS (
    SELECT host, indexed_at,
           CASE WHEN regexp_full_match(time_stamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                     AND time_stamp NOT LIKE '0000%'
                THEN TRY_CAST(regexp_replace(time_stamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - to_hours(coalesce(TRY_CAST(regexp_extract(time_stamp, '([+-]\d\d):\d\d$', 1) AS INTEGER), 0))
                     - to_minutes(coalesce(TRY_CAST(regexp_replace(time_stamp, '^.*([+-])\d\d:(\d\d)$', '\1\2') AS INTEGER), 0))
           END AS logged_at,
           epoch_us(indexed_at) - epoch_us(logged_at) AS delay
    FROM doc_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version, shard) = 1
)
SELECT host, count(*) AS documents, count(*) FILTER (delay IS NULL) AS untimed, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600000000) AS late,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_us,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 19 + 19) // 20] AS p95_delay_us
FROM firsts
WHERE host IS NOT NULL
GROUP BY host
