WITH jobs AS (
    SELECT job_id FROM @latest_feed
    WHERE job_status IN ('Completed', 'Invoiced', 'Won', 'Paid')
        AND (@instant(date_last_modified) >= @sync_cutoff OR @instant(created_at)::DATE >= @sync_cutoff::DATE)
), winners AS (
    SELECT coalesce(nullif(i.public_id, ''), nullif(i.invoice_number, ''), nullif(i.id, 0)::VARCHAR) AS invoice_number,
        job_id, coalesce(i.paid_amount, 0) AS amount_paid,
        coalesce(nullif(i.claim_amount_incl_tax, 0), i.claim_amount, 0) AS total,
        coalesce(i.status, '') AS invoice_status,
        @instant(i.created_at)::DATE AS invoice_date, @instant(i.due_date)::DATE AS due_date
    FROM (
        SELECT job_id, unnest(payload.invoices) AS i, generate_subscripts(payload.invoices, 1) AS pos
        FROM jobs JOIN @latest_successes USING (job_id)
    )
    QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY job_id DESC, pos DESC) = 1
)
SELECT * EXCLUDE (record_id) FROM @with_invoice_outcome(winners)
