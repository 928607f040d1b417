-- The tracker after the snapshot's best offer per key.
WITH offers AS (
    SELECT coalesce(time_stamp, 'null') AS row_key, 'metadata' AS kind,
           '{' || concat_ws(',', '"id":' || to_json(id)::VARCHAR, '"file":' || to_json(file_name)::VARCHAR,
                            '"message":' || to_json(message)::VARCHAR, '"timeStamp":' || to_json(time_stamp)::VARCHAR) || '}' AS payload,
           doc_version
    FROM log_docs
    QUALIFY row_number() OVER (PARTITION BY coalesce(time_stamp, 'null') ORDER BY doc_version DESC, id DESC) = 1
), applied AS (
    SELECT o.*, CASE WHEN s.row_key IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM offers o LEFT JOIN tracker_rows s ON s.row_key = o.row_key
    WHERE s.doc_version IS NULL OR s.doc_version <= o.doc_version
)
SELECT * FROM applied
UNION ALL
SELECT row_key, kind, payload, doc_version, 'kept' FROM tracker_rows WHERE row_key NOT IN (SELECT row_key FROM applied)
