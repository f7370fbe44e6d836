SELECT job_id,
    CASE
        WHEN billing.address_1 <> '' OR billing.address_city <> '' THEN @long_line(billing)
        WHEN postal IS NOT NULL THEN @long_line(postal)
        ELSE @long_line(job.customer.physical_address)
    END AS full_sync_address,
    CASE
        WHEN trim(@short_line(billing), ' ') <> '' THEN @short_line(billing)
        WHEN trim(@short_line(postal), ' ') <> '' THEN @short_line(postal)
        ELSE ''
    END AS master_address,
    @short_line(postal) AS postal_only, @short_line(billing) AS billing_only,
    @long_line(job.billing_contact) AS job_billing_address
FROM (
    SELECT *, job.customer.billing_contact AS billing, job.customer.postal_address AS postal FROM @latest_documents
)
