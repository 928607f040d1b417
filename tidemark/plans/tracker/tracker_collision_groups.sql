-- The least id that each document can reach through shared time texts.
WITH RECURSIVE links AS (
    SELECT DISTINCT id, min(id) OVER (PARTITION BY time_stamp) AS anchor FROM doc_changes WHERE time_stamp IS NOT NULL
), edges AS (
    SELECT id AS a, anchor AS b FROM links UNION SELECT anchor, id FROM links
), reach(id, origin) AS (
    SELECT DISTINCT id, id FROM doc_changes
    UNION
    SELECT e.b, r.origin FROM reach r JOIN edges e ON e.a = r.id WHERE r.origin < e.b
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY id
