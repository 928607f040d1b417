-- Each key's winner, with its day and the number of other days that held the key.
WITH keyed AS (
    SELECT coalesce(time_stamp, 'null') AS row_key, shard, doc_version, id, message, indexed_at::DATE AS batch_day
    FROM doc_changes
)
SELECT *, count(DISTINCT batch_day) OVER (PARTITION BY row_key) - 1 AS dropped_rows
FROM keyed
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY doc_version DESC, shard DESC) = 1
