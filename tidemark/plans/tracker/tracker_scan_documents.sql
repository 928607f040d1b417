-- The text members of each payload.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM tracker_rows
)
SELECT row_key, doc_version, doc IS NOT NULL AS readable,
       CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> '$.id' END AS id,
       CASE WHEN json_type(doc, '$.file') = 'VARCHAR' THEN doc ->> '$.file' END AS file_name,
       CASE WHEN json_type(doc, '$.message') = 'VARCHAR' THEN doc ->> '$.message' END AS message,
       CASE WHEN json_type(doc, '$.timeStamp') = 'VARCHAR' THEN doc ->> '$.timeStamp' END AS time_stamp
FROM parsed
