-- The stages that were not done by a deadline which the latest write has passed.
WITH flags AS (
    SELECT id, written_at, created_date, unnest(['indexing', 'persistence']) AS stage, unnest([indexing, persistence]) AS flag
    FROM (SELECT DISTINCT * FROM replay_updates)
)
SELECT id, stage, min(created_date) + INTERVAL 6 HOURS AS deadline, min(written_at) FILTER (flag = '1') AS done_at
FROM flags
GROUP BY id, stage
HAVING deadline < (SELECT max(written_at) FROM replay_updates) AND (done_at IS NULL OR done_at > deadline)
