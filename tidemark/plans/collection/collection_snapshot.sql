-- Three fields of every document.
SELECT file_name, message, time_stamp FROM log_docs
