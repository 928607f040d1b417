-- The tracker after the best warning or worse per key.
WITH offers AS (
    SELECT coalesce(time_stamp, 'null') AS row_key, 'metadata' AS kind,
           '{' || concat_ws(',', '"id":' || to_json(id)::VARCHAR, '"file":' || to_json(file_name)::VARCHAR,
                            '"message":' || to_json(message)::VARCHAR, '"timeStamp":' || to_json(time_stamp)::VARCHAR) || '}' AS payload,
           doc_version
    FROM doc_changes
    WHERE doc_version > 1 AND severity IN ('WARN', 'ERROR', 'FATAL')
    QUALIFY row_number() OVER (PARTITION BY coalesce(time_stamp, 'null') ORDER BY doc_version DESC, shard DESC) = 1
), applied AS (
    SELECT o.* FROM offers o
    WHERE NOT EXISTS (SELECT 1 FROM tracker_rows s WHERE s.row_key = o.row_key AND s.doc_version > o.doc_version)
)
SELECT * FROM applied
UNION ALL
SELECT row_key, kind, payload, doc_version FROM tracker_rows WHERE row_key NOT IN (SELECT row_key FROM applied)
