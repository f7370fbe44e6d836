WITH RECURSIVE objects(row_id, prefix, node) AS (
    SELECT row_id, '', doc FROM @json_responses WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT row_id, prefix || e.key || if(e.type = 'ARRAY', '[0].', '.'),
        if(e.type = 'ARRAY', json_extract(e.value, '$[0]'), e.value)
    FROM objects, json_each(node) e
    WHERE e.type = 'OBJECT' OR (e.type = 'ARRAY' AND json_type(e.value, '$[0]') = 'OBJECT')
), paths AS (
    SELECT DISTINCT row_id, prefix || e.key AS path, CASE
        WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN e.type = 'VARCHAR' THEN 'string'
        ELSE lower(e.type)
    END AS json_type
    FROM objects, json_each(node) e
)
SELECT endpoint, path, json_type, count(*) AS documents, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(nullif(json_type, 'null')) OVER (PARTITION BY endpoint, path) > 1 AS mixed
FROM paths JOIN @json_responses USING (row_id) GROUP BY endpoint, path, json_type
