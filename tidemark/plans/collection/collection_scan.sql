-- Exporting and loading changes nothing.
SELECT * FROM log_docs
