-- Each shard's backlog in pages of 500.
WITH waiting AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.shard ORDER BY c.doc_version) AS place
    FROM (SELECT DISTINCT * FROM doc_changes) c
    LEFT JOIN topic_cursors p ON p.topic_id = 'tracker_main' AND p.shard = c.shard
    WHERE c.doc_version > coalesce(p.cursor_version, 1)
)
SELECT shard, (place - 1) // 500 + 1 AS poll_no, count(*) AS delivered,
       min(doc_version) AS first_version, max(doc_version) AS cursor_version
FROM waiting
GROUP BY shard, poll_no
