-- The documents whose newest change loses its key to another document.
WITH keyed AS (
    SELECT id, coalesce(time_stamp, 'null') AS row_key, doc_version, shard FROM doc_changes
), winners AS (
    SELECT row_key, first(id ORDER BY doc_version DESC, shard DESC) AS winner_id, max(doc_version) AS winner_version,
           count(DISTINCT id) AS key_documents
    FROM keyed
    GROUP BY row_key
), newest AS (
    SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version DESC, shard DESC) = 1
)
SELECT id, row_key, doc_version, winner_id, winner_version, key_documents
FROM newest JOIN winners USING (row_key)
WHERE id <> winner_id
