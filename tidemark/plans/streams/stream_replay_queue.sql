-- The files that are pending after all writes.
WITH written AS (
    SELECT id,
           arg_max(replay, update_seq) FILTER (replay IS NOT NULL) AS replay,
           arg_max(indexing, update_seq) FILTER (indexing IS NOT NULL) AS indexing,
           arg_max(persistence, update_seq) FILTER (persistence IS NOT NULL) AS persistence,
           max(update_seq) AS last_update_seq
    FROM replay_updates
    GROUP BY id
), files AS (
    SELECT id, coalesce(w.replay, t.replay) AS replay, coalesce(w.indexing, t.indexing) AS indexing,
           coalesce(w.persistence, t.persistence) AS persistence, last_update_seq
    FROM replay_tracker t FULL JOIN written w USING (id)
)
SELECT * FROM files WHERE indexing IN ('0', '') OR persistence IN ('0', '')
