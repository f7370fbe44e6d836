WITH RECURSIVE named AS (
    SELECT DISTINCT row_id, alias FROM (
        SELECT row_id, unnest([
            nullif(id, 0)::VARCHAR, nullif(invoice_id, 0)::VARCHAR,
            trim(public_id, ' '), trim(invoice_number, ' '), trim(doc_number, ' ')
        ]) AS alias
        FROM invoice_feed
    ) WHERE alias <> ''
), links AS (
    SELECT DISTINCT a.alias AS one, b.alias AS other FROM named a JOIN named b USING (row_id)
), reach(alias, reached) AS (
    SELECT one, other FROM links
    UNION
    SELECT alias, other FROM reach JOIN links ON one = reached
), aliases AS (
    SELECT alias, min(reached) AS invoice_key, count(*) AS alias_count FROM reach GROUP BY alias
)
SELECT aliases.*, (sum(coalesce(records, 0)) OVER (PARTITION BY invoice_key))::BIGINT AS stored_records
FROM aliases
LEFT JOIN (SELECT trim(invoice_number, ' ') AS alias, count(*) AS records FROM target_invoices GROUP BY 1) USING (alias)
