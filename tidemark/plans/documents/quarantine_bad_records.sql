-- Each record with its key, or the reason why it has none.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM raw_feed
)
SELECT feed_seq, CASE WHEN json_type(doc, '$.timeStamp') = 'VARCHAR' THEN doc ->> '$.timeStamp' END AS row_key,
       CASE WHEN doc IS NULL THEN 'malformed_json'
            WHEN coalesce(json_type(doc, '$.timeStamp'), 'NULL') = 'NULL' THEN 'missing_key'
            WHEN json_type(doc, '$.timeStamp') <> 'VARCHAR' THEN 'non_string_key'
       END AS reason,
       payload
FROM parsed
