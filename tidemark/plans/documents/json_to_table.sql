-- Members of the declared type; anything else is null.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM raw_feed
)
SELECT feed_seq, doc IS NOT NULL AS readable,
       CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> '$.id' END AS id,
       CASE WHEN json_type(doc, '$._version_') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$._version_' AS BIGINT) END AS doc_version,
       CASE WHEN json_type(doc, '$.file') = 'VARCHAR' THEN doc ->> '$.file' END AS file_name,
       CASE WHEN json_type(doc, '$.message') = 'VARCHAR' THEN doc ->> '$.message' END AS message,
       CASE WHEN json_type(doc, '$.timeStamp') = 'VARCHAR' THEN doc ->> '$.timeStamp' END AS time_stamp,
       CASE WHEN json_type(doc, '$.elapsed_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.elapsed_ms')::DOUBLE END AS elapsed_ms,
       CASE WHEN json_type(doc, '$.retried') = 'BOOLEAN' THEN (doc ->> '$.retried')::BOOLEAN END AS retried,
       CASE WHEN json_type(doc, '$.tags') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$.tags[*]'))
            THEN doc ->> '$.tags[*]' END AS tags,
       CASE WHEN json_type(doc, '$.http.status') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.http.status' AS BIGINT) END AS http_status
FROM parsed
