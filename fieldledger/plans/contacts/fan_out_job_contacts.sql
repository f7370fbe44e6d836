WITH found AS @with_document(target_invoices)
SELECT record_id, job_number, site_contact_name, site_contact_email, site_contact_phone, main_contact_name,
    main_contact_email, main_contact_phone, billing_contact_name, billing_contact_email, billing_contact_phone,
    if(job_number <> '', 'failed', 'skipped') AS outcome
FROM found WHERE job IS NULL
UNION ALL
SELECT record_id, job_number,
    @contact_name(site), coalesce(@emails(site)[-1], ''), coalesce(array_to_string(@landlines(site), ', '), ''),
    @contact_name(job.main_contact), coalesce(@emails(job.main_contact)[-1], ''),
    coalesce(array_to_string(@phones(job.main_contact), ', '), ''),
    @contact_name(job.billing_contact), coalesce(@emails(job.billing_contact)[-1], ''),
    coalesce(array_to_string(@phones(job.billing_contact), ', '), ''),
    'updated'
FROM found WHERE job IS NOT NULL
