-- Where each row ends up.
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
SELECT row_key, kind, payload, doc_version,
       CASE WHEN instant IS NULL THEN 'undated' WHEN instant < TIMESTAMP '2024-01-05 00:00:00' THEN 'archived' ELSE 'kept' END AS fate
FROM dated
