WITH chosen AS (
    SELECT job_id, job.site_address AS site, coalesce(job.customer.main_contact, job.main_contact) AS first_main,
        coalesce(job.customer.billing_contact, job.billing_contact) AS billing
    FROM @latest_documents
), judged AS (
    SELECT *, first_main IS NOT NULL AND billing IS NOT NULL AND first_main.id IS NOT DISTINCT FROM billing.id
        AS main_suppressed
    FROM chosen
)
SELECT job_id,
    @contact_name(site) AS site_name, coalesce(@emails(site)[-1], '') AS site_email,
    coalesce(array_to_string(@phones(site), ', '), '') AS site_phone,
    @contact_name(shown) AS main_name, coalesce(@emails(shown)[-1], '') AS main_email,
    coalesce(array_to_string(@phones(shown), ', '), '') AS main_phone,
    @contact_name(billing) AS billing_name, coalesce(@emails(billing)[-1], '') AS billing_email,
    coalesce(array_to_string(@phones(billing), ', '), '') AS billing_phone,
    main_suppressed
FROM (SELECT *, CASE WHEN NOT main_suppressed THEN first_main END AS shown FROM judged)
