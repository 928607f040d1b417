-- The tracker rows that differ in key or version from their document's newest state.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM tracker_rows
), tracked AS (
    SELECT row_key, doc ->> '$.id' AS id, doc_version AS stored_version FROM parsed WHERE json_type(doc, '$.id') = 'VARCHAR'
), newest AS (
    SELECT id, coalesce(time_stamp, 'null') AS current_key, doc_version AS current_version
    FROM (SELECT *, false AS from_feed FROM log_docs UNION ALL SELECT *, true FROM doc_changes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version DESC, from_feed DESC, shard DESC) = 1
)
SELECT row_key, id,
       CASE WHEN current_key IS NULL THEN 'unknown_document'
            WHEN current_key <> row_key THEN 'moved'
            WHEN stored_version < current_version THEN 'outdated'
       END AS problem,
       stored_version, current_key, current_version
FROM tracked LEFT JOIN newest USING (id)
WHERE problem IS NOT NULL
