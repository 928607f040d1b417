WITH changes AS (
    SELECT DISTINCT shard, doc_version, id, indexed_at, payload,
        time_bucket(INTERVAL 10 SECOND, indexed_at + INTERVAL 9999999 MICROSECOND) AS poll
    FROM commit_feed
    WHERE doc_version > 1
), placed AS (
    SELECT *,
        min(poll) OVER (
            PARTITION BY shard ORDER BY doc_version DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS passed_at,
        max(doc_version) OVER (
            PARTITION BY shard ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS cursor_version
    FROM changes
)
SELECT shard, doc_version, id, indexed_at, payload, passed_at, cursor_version FROM placed WHERE passed_at < poll
