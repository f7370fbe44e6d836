SELECT job_id,
    CASE
        WHEN site IS NOT NULL THEN coalesce(site.address_suburb, '')
        WHEN len(parts) > 1 THEN parts[2]
        WHEN line <> '' THEN 'Unknown'
        ELSE ''
    END AS site_suburb,
    CASE
        WHEN site IS NOT NULL THEN coalesce(site.address_city, '')
        WHEN len(parts) > 2 THEN split_part(parts[3], ' ', 1)
        ELSE site_suburb
    END AS site_city,
    coalesce(billing.address_suburb, '') AS billing_suburb, coalesce(billing.address_city, '') AS billing_city,
    site_suburb <> billing_suburb OR site_city <> billing_city AS differs
FROM (
    SELECT job_id, job.site_address AS site, job.site_address_text AS line,
        [trim(part, ' ') FOR part IN string_split(job.site_address_text, ',')] AS parts,
        coalesce(job.customer.billing_contact, job.customer.postal_address, job.customer.physical_address) AS billing
    FROM @latest_documents
)
