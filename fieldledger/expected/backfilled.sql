-- The master list after every incomplete row has been filled from its job's latest document.
WITH documents AS MATERIALIZED (
    SELECT digits, coalesce(job.customer.customer_full_name, '') AS customer, @backfill_line(site) AS address,
        @contact_name(site) AS name, coalesce(@emails(site)[1], '') AS email,
        coalesce(array_to_string(@phones(site), ', '), '') AS phone
    FROM (SELECT *, coalesce(job.site_address, payload.site_contact) AS site FROM @latest_documents_by_digits)
), judged AS (
    SELECT *, CASE
        WHEN trim(site_address, ' ') <> '' AND trim(site_contact_name, ' ') <> '' AND trim(customer_name, ' ') <> ''
            THEN 'skipped'
        WHEN digits IS NULL THEN 'failed'
        ELSE 'updated'
    END AS outcome
    FROM master_list LEFT JOIN documents ON digits = regexp_replace(job_number, '^NW-', '')
)
SELECT record_id, job_number, customer_name, site_address, site_contact_name, site_contact_email, site_contact_phone,
    outcome
FROM judged WHERE outcome <> 'updated'
UNION ALL
SELECT record_id, job_number, customer, address, name, email, phone, outcome FROM judged WHERE outcome = 'updated'
