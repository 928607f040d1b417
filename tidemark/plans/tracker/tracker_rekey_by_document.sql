-- Each document's newest row.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM tracker_rows
), identified AS (
    SELECT *, CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> '$.id' END AS id FROM parsed
)
SELECT id, row_key AS old_key, kind, payload, doc_version, count(*) OVER (PARTITION BY id) AS merged_rows
FROM identified
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version DESC NULLS LAST, row_key DESC) = 1
