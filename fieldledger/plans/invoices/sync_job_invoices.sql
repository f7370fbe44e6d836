WITH billing AS (
    SELECT job_id, number FROM @latest_feed
    WHERE regexp_matches(lower(status), 'invoiced|payment|paid|complete|finish|ready to invoice|ready for invoice')
), jobs AS (
    SELECT job_id, number, payload.invoices AS invoices, payload.job_card.job.brief_description AS described
    FROM (
        SELECT * FROM billing UNION ALL
        SELECT job_id, job_number FROM @newest_jobs WHERE basis = 'created' AND NOT EXISTS (SELECT 1 FROM billing)
    ) JOIN @latest_successes USING (job_id)
    WHERE number <> ''
), offered AS (
    SELECT job_id, pos,
        coalesce(nullif(i.id, 0)::VARCHAR, nullif(i.invoice_id, 0)::VARCHAR, nullif(i.invoice_number, ''))
            AS invoice_number,
        number AS job_number, coalesce(nullif(i.total, 0), nullif(i.amount, 0), 0.01) AS total,
        coalesce(i.amount_paid, 0) AS amount_paid, coalesce(nullif(i.status, ''), 'Unknown') AS invoice_status,
        @instant(i.due_date)::DATE AS due_date
    FROM (SELECT *, unnest(invoices) AS i, generate_subscripts(invoices, 1) AS pos FROM jobs)
    UNION ALL
    SELECT job_id, 1, 'WO-' || number, number, 0.01, 0.01, 'Ready to invoice', DATE '2025-07-31'
    FROM jobs WHERE coalesce(len(invoices), 0) = 0 AND described <> ''
), winners AS (
    SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY job_id DESC, pos DESC) = 1
)
SELECT * EXCLUDE (job_id, pos, record_id) FROM @with_invoice_outcome(winners)
