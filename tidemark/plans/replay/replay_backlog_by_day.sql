-- Unfinished and unclear files per creation day.
WITH daily AS (
    SELECT created_date::DATE AS created_day, count(*) AS files,
           count(*) FILTER (indexing IN ('0', '')) AS indexing_pending,
           count(*) FILTER (persistence IN ('0', '')) AS persistence_pending,
           count(*) FILTER (indexing IN ('0', '') OR persistence IN ('0', '')) AS pending,
           files - pending - count(*) FILTER (indexing = '1' AND persistence = '1') AS unclear
    FROM replay_tracker
    WHERE created_date IS NOT NULL
    GROUP BY created_day
)
SELECT *, (sum(pending) OVER (ORDER BY created_day))::BIGINT AS pending_so_far FROM daily
