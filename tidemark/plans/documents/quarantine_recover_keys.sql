-- The objects without a string key, and the key that can be recovered from each.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM raw_feed
), assessed AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.timeStamp[*]') = ['VARCHAR'] THEN 'single_value'
                WHEN json_type(doc, '$.timeStamp') IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(doc ->> '$.timeStamp' AS BIGINT) BETWEEN 0 AND 253402300799999 THEN 'epoch_millis'
                WHEN coalesce(json_type(doc, '$.timeStamp'), 'NULL') = 'NULL'
                     AND json_type(doc, '$.timestamp') = 'VARCHAR' THEN 'other_case'
                ELSE 'none'
           END AS recovery
    FROM parsed
    WHERE doc IS NOT NULL AND json_type(doc, '$.timeStamp') IS DISTINCT FROM 'VARCHAR'
)
SELECT feed_seq,
       CASE recovery
           WHEN 'single_value' THEN doc ->> '$.timeStamp[0]'
           WHEN 'epoch_millis' THEN strftime(epoch_ms((doc ->> '$.timeStamp')::BIGINT), '%Y-%m-%dT%H:%M:%S.%gZ')
           WHEN 'other_case' THEN doc ->> '$.timestamp'
       END AS row_key,
       recovery, payload
FROM assessed
