WITH fetched AS (
    SELECT *, coalesce(nullif(id, 0), nullif(invoice_id, 0)) AS source_id,
        coalesce(nullif(invoice_number, ''), nullif(doc_number, '')) AS number,
        coalesce(nullif(doc_date, ''), nullif(created_at, ''), invoice_date) AS issued
    FROM invoice_feed WHERE source_id IN (SELECT invoice_id FROM @harvest_invoice_refs)
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, row_id DESC) = 1
), winners AS (
    SELECT number AS invoice_number, source_id, coalesce(job_number, '') AS job_number,
        coalesce(nullif(f.amount_paid, 0), nullif(f.amount, 0), f.total, 0) AS amount_paid,
        coalesce(nullif(f.total, 0), nullif(f.amount_paid, 0), f.amount, 0) AS total,
        coalesce(nullif(status, ''), 'UNKNOWN') AS invoice_status, @instant(issued)::DATE AS invoice_date
    FROM fetched f QUALIFY row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT * FROM @with_invoice_outcome(winners)
