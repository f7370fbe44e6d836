SELECT job_id, (pos - 1)::INT AS position,
    coalesce(nullif(i.invoice_number, ''), nullif(i.doc_number, ''), i.id::VARCHAR, '') AS invoice_number,
    number AS job_number, coalesce(nullif(job.customer_full_name, ''), job.customer_name, '') AS customer_name,
    coalesce(@first_email_item(job.site_address), '') AS site_contact_email,
    coalesce(@first_email_item(job.main_contact), '') AS customer_email,
    CASE
        WHEN job.company_name <> '' THEN job.company_name
        WHEN job.site_address.first_name <> '' AND job.site_address.last_name <> ''
            THEN job.site_address.first_name || ' ' || job.site_address.last_name
        ELSE customer_name
    END AS payer_label
FROM (
    SELECT *, unnest(invoices) AS i, generate_subscripts(invoices, 1) AS pos
    FROM (
        SELECT *, coalesce(payload.invoices, payload.job_card.invoices, job.invoices) AS invoices
        FROM @latest_documents
    )
)
WHERE i IS NOT NULL
