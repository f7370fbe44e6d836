SELECT job_id, job.internal_id, job.long_description,
    CASE
        WHEN job.site_address IS NOT NULL THEN job.site_address.id
        WHEN coalesce(job.site_address_text, '') = '' THEN payload.site_contact.id
    END AS site_contact_id,
    len(coalesce(job.invoices, payload.invoices))::INT AS invoice_count,
    list_sum([i.total FOR i IN coalesce(job.invoices, payload.invoices)])::DECIMAL(28, 2) AS invoice_total
FROM @latest_documents
