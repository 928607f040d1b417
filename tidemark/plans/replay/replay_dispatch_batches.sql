-- The pending files in order, 500 to a batch.
SELECT id, replay, created_date, row_number() OVER (ORDER BY created_date NULLS LAST, id) AS queue_no,
       (queue_no - 1) // 500 + 1 AS batch_no
FROM replay_tracker
WHERE (indexing IN ('0', '') OR persistence IN ('0', ''))
