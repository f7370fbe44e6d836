WITH candidates AS (
    SELECT job_id, regexp_replace(number, '^NW-', '') AS digits, CASE
        WHEN regexp_matches(lower(status), 'invoiced|paid|completed') THEN 1
        WHEN total_claimed > 0 OR total_paid > 0 OR invoice_count > 0 OR has_invoice THEN 2
        WHEN contains(lower(status), 'won') THEN 3
    END AS tier
    FROM @latest_feed
), held AS (
    SELECT c.job_id, tier, d.job, unnest(d.payload.invoices) AS i, generate_subscripts(d.payload.invoices, 1) AS pos
    FROM candidates c
    LEFT JOIN @latest_documents by_id ON by_id.job_id = c.job_id
    LEFT JOIN @latest_documents_by_digits by_number ON by_number.digits = c.digits
    JOIN @all_documents d ON d.row_id = coalesce(by_id.row_id, by_number.row_id)
    WHERE tier IS NOT NULL
), winners AS (
    SELECT coalesce(nullif(i.invoice_number, ''), nullif(i.doc_number, '')) AS invoice_number, job_id, tier,
        coalesce(nullif(i.amount_paid, 0), nullif(i.amount, 0), i.total, 0) AS amount_paid,
        coalesce(nullif(i.total, 0), amount_paid) AS total,
        coalesce(nullif(i.status, ''), 'UNKNOWN') AS invoice_status,
        coalesce(nullif(job.customer_full_name, ''), job.customer_name, '') AS customer_name
    FROM held QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY job_id DESC, pos DESC) = 1
)
SELECT * EXCLUDE (record_id) FROM @with_invoice_outcome(winners)
