-- The type that holds all values of each top-level member.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM raw_feed
), typed AS (
    SELECT m.key AS field_name,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(m.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
                WHEN m.type = 'VARCHAR' THEN 'string'
                WHEN m.type = 'OBJECT' THEN 'struct'
                WHEN m.type IN ('BOOLEAN', 'ARRAY') THEN lower(m.type)
           END AS value_type
    FROM parsed, json_each(doc) m
)
SELECT field_name,
       CASE WHEN count(DISTINCT value_type) = 1 THEN min(value_type)
            WHEN bool_and(value_type IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
       END AS data_type,
       count(value_type) AS filled_docs, count(DISTINCT value_type) > 1 AS mixed
FROM typed
GROUP BY field_name
