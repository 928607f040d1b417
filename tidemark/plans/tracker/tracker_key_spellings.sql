-- The instants that two or more keys name.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(row_key, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                     AND row_key NOT LIKE '0000%'
                THEN TRY_CAST(regexp_replace(row_key, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - to_hours(coalesce(TRY_CAST(regexp_extract(row_key, '([+-]\d\d):\d\d$', 1) AS INTEGER), 0))
                     - to_minutes(coalesce(TRY_CAST(regexp_replace(row_key, '^.*([+-])\d\d:(\d\d)$', '\1\2') AS INTEGER), 0))
           END AS instant
    FROM tracker_rows
)
SELECT instant, count(*) AS key_count, list(row_key ORDER BY row_key) AS row_keys,
       first(row_key ORDER BY doc_version DESC NULLS LAST, row_key DESC) AS newest_key
FROM dated
WHERE instant IS NOT NULL
GROUP BY instant
HAVING count(*) > 1
