SELECT row_id,
    CASE WHEN json_type(node, '$.invoice_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(node ->> 'invoice_id' AS BIGINT) END
        AS invoice_id,
    CASE WHEN json_type(node, '$.invoice_number') = 'VARCHAR' THEN node ->> 'invoice_number' END AS invoice_number,
    CASE WHEN json_type(node, '$.job_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(node ->> 'job_id' AS BIGINT) END
        AS job_id,
    CASE WHEN json_type(node, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(node ->> 'amount' AS DECIMAL(18, 2)) END AS amount
FROM (
    SELECT row_id, n.value AS node
    FROM (SELECT * FROM @json_responses WHERE endpoint = 'financial_data' AND doc IS NOT NULL) r, json_tree(r.doc) n
    WHERE n.type = 'OBJECT'
)
WHERE json_extract(node, '$.invoice_id')::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false')
    OR json_extract(node, '$.invoice_number')::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false')
