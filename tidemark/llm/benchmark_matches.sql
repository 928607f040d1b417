-- BM25 in whole numbers, with k1 = 1.2 and b = 0.25, from a full index of the documents.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS n, count(*) OVER () AS n_docs, sum(sum(tf)) OVER () AS n_terms
    FROM postings GROUP BY doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings GROUP BY term
), scores AS (
    SELECT id AS item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // n_terms))))::BIGINT AS score
    FROM terms JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
