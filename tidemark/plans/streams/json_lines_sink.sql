-- One line per delivery.
SELECT indexed_at::DATE AS archive_day, id, doc_version, shard, message,
       '{' || concat_ws(',', '"id":' || to_json(id)::VARCHAR, '"_version_":' || doc_version,
                        '"shard":' || to_json(shard)::VARCHAR, '"file":' || to_json(file_name)::VARCHAR,
                        '"message":' || to_json(message)::VARCHAR, '"timeStamp":' || to_json(time_stamp)::VARCHAR)
           || '}' AS json_line
FROM doc_changes
