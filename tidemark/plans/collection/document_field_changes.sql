-- Each field that differs from the document's previous change.
WITH fields AS (
    SELECT id, shard, doc_version,
           unnest(['file_name', 'message', 'time_stamp', 'severity', 'host']) AS field_name,
           unnest([file_name, message, time_stamp, severity, host]) AS new_value
    FROM (SELECT DISTINCT * FROM doc_changes)
)
SELECT shard, doc_version, field_name, id, lag(new_value) OVER versions AS old_value, new_value
FROM fields
WINDOW versions AS (PARTITION BY id, field_name ORDER BY doc_version, shard)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
