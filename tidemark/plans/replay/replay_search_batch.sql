-- The pending files strictly inside each readable range.
WITH valid AS (
    SELECT window_id, TRY_CAST(from_date AS TIMESTAMP) AS starts, TRY_CAST(to_date AS TIMESTAMP) AS ends
    FROM replay_windows
    WHERE strftime(starts, '%Y-%m-%d %H:%M:%S') = from_date AND strftime(ends, '%Y-%m-%d %H:%M:%S') = to_date
)
SELECT window_id, id, replay
FROM valid JOIN replay_tracker ON starts < created_date AND created_date < ends
WHERE (indexing IN ('0', '') OR persistence IN ('0', ''))
