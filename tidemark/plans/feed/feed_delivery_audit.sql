-- Deliveries and repeats per shard and day.
WITH copies AS (
    SELECT shard, indexed_at::DATE AS indexed_day, doc_version, id, count(*) AS copies FROM doc_changes GROUP BY ALL
), daily AS (
    SELECT shard, indexed_day, sum(copies)::BIGINT AS deliveries, count(DISTINCT doc_version) AS changes,
           count(DISTINCT id) AS documents, count(*) FILTER (copies > 1) AS redelivered_changes, max(copies) AS max_copies
    FROM copies
    GROUP BY ALL
)
SELECT *, changes / sum(changes) OVER (PARTITION BY indexed_day) AS day_share FROM daily
