SELECT job_id, role, @contact_name(contact) AS name,
    coalesce(@emails(contact)[1], '') AS first_email, coalesce(@emails(contact)[-1], '') AS last_email,
    coalesce(array_to_string(@phones(contact), ', '), '') AS all_phones,
    coalesce(array_to_string(if(role = 'site', @landlines(contact), @phones(contact)), ', '), '') AS record_phones,
    coalesce(if(role = 'site', @landlines(contact), @phones(contact))[1], '') AS first_phone
FROM (
    SELECT job_id, unnest(['site', 'main', 'billing']) AS role,
        unnest([job.site_address, job.main_contact, job.billing_contact]) AS contact
    FROM @latest_documents
)
WHERE contact IS NOT NULL
