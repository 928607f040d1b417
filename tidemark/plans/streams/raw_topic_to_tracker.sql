-- The last record per key, among those whose key is a string or missing.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM raw_feed
)
SELECT coalesce(doc ->> '$.timeStamp', 'null') AS row_key, 'metadata' AS kind, payload, feed_seq
FROM parsed
WHERE doc IS NOT NULL AND coalesce(json_type(doc, '$.timeStamp'), 'NULL') IN ('VARCHAR', 'NULL')
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY feed_seq DESC) = 1
