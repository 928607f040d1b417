-- Each cursor moved to just before its shard's first change since the time.
WITH moves AS (
    SELECT topic_id, shard, cursor_version AS old_cursor,
           least(cursor_version, (SELECT min(doc_version) - 1 FROM doc_changes c
                                  WHERE c.shard = p.shard AND indexed_at >= TIMESTAMP '2024-01-10 00:00:00')) AS new_cursor
    FROM topic_cursors p
)
SELECT m.*, (SELECT count(DISTINCT doc_version) FROM doc_changes c
             WHERE c.shard = m.shard AND doc_version > m.new_cursor AND doc_version <= m.old_cursor) AS reopened
FROM moves m
