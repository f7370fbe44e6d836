SELECT record_id, job_number,
    coalesce(nullif(job.customer.customer_full_name, ''), customer_name) AS customer_name,
    coalesce(nullif(@short_line(job.site_contact.address), ''), site_address) AS site_address,
    CASE
        WHEN trim(@short_line(job.customer.billing_contact), ' ') <> '' THEN @short_line(job.customer.billing_contact)
        WHEN trim(@short_line(job.customer.postal_address), ' ') <> '' THEN @short_line(job.customer.postal_address)
        ELSE billing_address
    END AS billing_address,
    coalesce(
        nullif([item.contact_val FOR item IN site.contact_items IF item.contact_type = 'phone'][1], ''),
        site_contact_phone
    ) AS site_contact_phone,
    coalesce(nullif(@first_email_item(job.main_contact), ''), main_contact_email) AS main_contact_email,
    coalesce(nullif(coalesce(job.invoices, payload.invoices)[1].invoice_number, ''), invoice_number) AS invoice_number,
    CASE WHEN coalesce(job_number, '') = '' THEN 'skipped' WHEN job IS NULL THEN 'failed' ELSE 'updated' END AS outcome
FROM @with_document(master_list)
