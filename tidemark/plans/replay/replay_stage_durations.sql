-- From each file's first registration to the first success of each stage.
WITH flags AS (
    SELECT id, written_at, created_date, unnest(['indexing', 'persistence']) AS stage, unnest([indexing, persistence]) AS flag
    FROM (SELECT DISTINCT * FROM replay_updates)
)
SELECT id, stage, min(f.created_date) AS created_date, min(written_at) FILTER (flag = '1') AS done_at,
       epoch_us(done_at) - epoch_us(min(f.created_date)) AS duration_us,
       count(*) FILTER (f.created_date IS NULL AND flag IN ('0', '')) AS failures
FROM flags f
GROUP BY id, stage
HAVING count(f.created_date) > 0
