WITH held AS (
    SELECT *, CASE
        WHEN len(job.invoices) > 0 THEN job.invoices
        WHEN len(payload.invoices) > 0 THEN payload.invoices
        ELSE payload.job_card.invoices
    END AS invoices
    FROM @latest_documents
), offered AS (
    SELECT @canonical_number(i) AS invoice_number, 'job' AS source, number AS job_number,
        coalesce(nullif(job.customer_full_name, ''), job.customer_name, '') AS customer_name,
        @canonical_paid(i) AS amount_paid, @canonical_total(i) AS total, i.status, i.is_final AND i.is_sent AS is_out,
        job_id AS first_order, pos AS second_order
    FROM (SELECT *, unnest(invoices) AS i, generate_subscripts(invoices, 1) AS pos FROM held)
    UNION ALL
    SELECT @canonical_number(f), 'feed', coalesce(job_number, ''),
        coalesce(nullif(customer_name, ''), customer_full_name, ''),
        @canonical_paid(f), @canonical_total(f), status, is_final AND is_sent, epoch_us(fetched_at), row_id
    FROM invoice_feed f
), winners AS (
    SELECT invoice_number, source, job_number, customer_name, amount_paid, total,
        coalesce(nullif(status, ''), 'Unknown') AS invoice_status,
        coalesce(lower(status) = 'paid' OR is_out, false) AS done
    FROM offered
    QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY source, first_order DESC, second_order DESC) = 1
)
SELECT * FROM @with_invoice_outcome(winners)
