-- The pending files strictly inside the range.
SELECT id, replay
FROM replay_tracker
WHERE (indexing IN ('0', '') OR persistence IN ('0', ''))
  AND TIMESTAMP '2024-01-05 10:00:00' < created_date AND created_date < TIMESTAMP '2024-01-20 10:00:00'
