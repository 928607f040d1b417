-- The 20 documents with the lowest versions.
SELECT row_number() OVER (ORDER BY doc_version, id)::INTEGER AS row_no, id, doc_version, file_name, message, time_stamp
FROM log_docs
QUALIFY row_no <= 20
