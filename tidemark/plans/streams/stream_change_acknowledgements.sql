-- The first confirmation of each change's file within six hours.
SELECT shard, doc_version, file_name, indexed_at, min(written_at) AS acknowledged_at
FROM doc_changes c
LEFT JOIN (SELECT * FROM replay_updates WHERE persistence = '1') w
       ON w.id = c.file_name AND written_at BETWEEN indexed_at AND indexed_at + INTERVAL 6 HOURS
GROUP BY ALL
