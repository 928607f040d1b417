-- Each topic's matching deliveries past its position, with the fields that it lists.
SELECT t.topic_id, c.shard, c.doc_version,
       CASE WHEN list_has_any(t.listed, ['*', 'id']) THEN c.id END AS id,
       CASE WHEN list_has_any(t.listed, ['*', 'file_name']) THEN c.file_name END AS file_name,
       CASE WHEN list_has_any(t.listed, ['*', 'message']) THEN c.message END AS message,
       CASE WHEN list_has_any(t.listed, ['*', 'time_stamp']) THEN c.time_stamp END AS time_stamp,
       CASE WHEN list_has_any(t.listed, ['*', 'severity']) THEN c.severity END AS severity,
       CASE WHEN list_has_any(t.listed, ['*', 'host']) THEN c.host END AS host
FROM doc_changes c
JOIN (SELECT *, [trim(name, ' ') FOR name IN string_split(doc_fields, ',')] AS listed FROM topics) t
  ON (t.file_prefix IS NULL OR starts_with(c.file_name, t.file_prefix))
 AND (t.severity IS NULL OR c.severity = t.severity)
 AND (t.needle IS NULL OR contains(c.message, t.needle))
LEFT JOIN topic_cursors p ON p.topic_id = t.topic_id AND p.shard = c.shard
WHERE c.doc_version > coalesce(p.cursor_version, 1)
