SELECT DISTINCT works_order_id, coalesce(nullif(order_number, ''), works_order_id::VARCHAR) AS invoice_number,
    coalesce(@positive(total), 0.01) AS total, 0.01::DECIMAL(18, 2) AS amount_paid,
    'Ready to invoice' AS invoice_status, false AS done,
    coalesce(@instant(created_at)::DATE, DATE '2025-07-01') AS invoice_date, DATE '2025-07-31' AS due_date,
    coalesce(nullif(number, ''), job_number, '') AS job_number, payer AS customer_name,
    CASE
        WHEN job.company_name <> '' THEN job.company_name
        WHEN job.site_address.first_name <> '' AND job.site_address.last_name <> ''
            THEN job.site_address.first_name || ' ' || job.site_address.last_name
        ELSE payer
    END AS payer_label
FROM (
    SELECT *, coalesce(
        nullif(job.customer_full_name, ''), nullif(job.customer_name, ''), nullif(w.customer.name, ''),
        w.customer_name, ''
    ) AS payer
    FROM works_orders w LEFT JOIN @latest_documents USING (job_id)
    WHERE invoice IS NULL AND invoices IS NULL
)
