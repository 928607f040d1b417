-- The keys whose last record has a lower version than an earlier one.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM raw_feed
), keyed AS (
    SELECT coalesce(doc ->> '$.timeStamp', 'null') AS row_key, feed_seq,
           CASE WHEN json_type(doc, '$._version_') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$._version_' AS BIGINT) END AS stored_version
    FROM parsed
    WHERE doc IS NOT NULL AND coalesce(json_type(doc, '$.timeStamp'), 'NULL') IN ('VARCHAR', 'NULL')
)
SELECT *, max(stored_version) OVER (PARTITION BY row_key) AS highest_version
FROM keyed
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY feed_seq DESC) = 1 AND stored_version < highest_version
