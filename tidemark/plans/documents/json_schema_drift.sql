-- Each day's members and JSON types, marked where no earlier day has them.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM raw_feed
), daily AS (
    SELECT received_at::DATE AS received_day, m.key AS field_name,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND regexp_full_match(m.value::VARCHAR, '-?\d+') THEN 'integer'
                WHEN m.type = 'DOUBLE' THEN 'fraction'
                WHEN m.type = 'VARCHAR' THEN 'string'
                ELSE lower(m.type)
           END AS json_type,
           count(*) AS records
    FROM parsed, json_each(doc) m
    WHERE m.type <> 'NULL'
    GROUP BY ALL
)
SELECT d.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM daily e WHERE e.field_name = d.field_name AND e.received_day < d.received_day)
            THEN 'new_field'
            WHEN NOT EXISTS (SELECT 1 FROM daily e WHERE e.field_name = d.field_name AND e.json_type = d.json_type
                                                     AND e.received_day < d.received_day)
            THEN 'new_type'
            ELSE 'known'
       END AS drift
FROM daily d
