-- Each write's effect on its file, summed per hour on top of the tracker's backlog.
WITH states AS (
    SELECT w.id, update_seq, written_at, (t.indexing IN ('0', '') OR t.persistence IN ('0', '')) IS TRUE AS at_first,
           (coalesce(last_value(w.indexing IGNORE NULLS) OVER so_far, t.indexing) IN ('0', '')
            OR coalesce(last_value(w.persistence IGNORE NULLS) OVER so_far, t.persistence) IN ('0', '')) IS TRUE AS is_pending
    FROM (SELECT DISTINCT * FROM replay_updates) w LEFT JOIN replay_tracker t ON t.id = w.id
    WINDOW so_far AS (PARTITION BY w.id ORDER BY update_seq)
), steps AS (
    SELECT *, coalesce(lag(is_pending) OVER (PARTITION BY id ORDER BY update_seq), at_first) AS was_pending FROM states
), hourly AS (
    SELECT date_trunc('hour', written_at) AS hour_start, count(*) AS writes,
           count(*) FILTER (is_pending AND NOT was_pending) AS opened,
           count(*) FILTER (was_pending AND NOT is_pending) AS closed
    FROM steps
    GROUP BY hour_start
)
SELECT *, ((SELECT count(*) FROM replay_tracker WHERE indexing IN ('0', '') OR persistence IN ('0', ''))
           + sum(opened - closed) OVER (ORDER BY hour_start))::BIGINT AS backlog
FROM hourly
