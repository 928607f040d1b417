-- Each column from the file's last write that sets it, else from the tracker.
WITH written AS (
    SELECT id,
           arg_max(replay, update_seq) FILTER (replay IS NOT NULL) AS replay,
           arg_max(created_date, update_seq) FILTER (created_date IS NOT NULL) AS created_date,
           arg_max(indexing, update_seq) FILTER (indexing IS NOT NULL) AS indexing,
           arg_max(persistence, update_seq) FILTER (persistence IS NOT NULL) AS persistence
    FROM replay_updates
    GROUP BY id
)
SELECT id, coalesce(w.replay, t.replay) AS replay, coalesce(w.created_date, t.created_date) AS created_date,
       coalesce(w.indexing, t.indexing) AS indexing, coalesce(w.persistence, t.persistence) AS persistence
FROM replay_tracker t FULL JOIN written w USING (id)
