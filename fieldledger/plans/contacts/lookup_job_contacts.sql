WITH asked AS (
    SELECT DISTINCT job_number AS record_id, regexp_replace(trim(job_number, ' '), '^[Nn][Ww]-', 'NW-') AS job_number
    FROM target_jobs WHERE job_number <> ''
), answers AS (
    SELECT record_id AS asked_number, job_id, job, job.main_contact AS main, job.billing_contact AS billing,
        coalesce(job.site_address, CASE WHEN coalesce(job.site_address_text, '') = '' THEN payload.site_contact END) AS site
    FROM @with_document(asked)
), found AS (
    SELECT asked_number, job_id,
        coalesce(nullif(job.internal_id, ''), job.internal_job_id::VARCHAR, 'Unknown') AS job_number,
        coalesce(nullif(job.job_status, ''), nullif(job.status_name, ''), 'Unknown') AS job_status,
        coalesce(nullif(job.customer_full_name, ''), nullif(job.customer_name, ''), 'Unknown') AS customer_name,
        if(site IS NULL, coalesce(nullif(job.site_address_text, ''), 'Unknown'), @regional_line(site)) AS site_address,
        if(billing.address_1 <> '', @regional_line(billing), '') AS billing_address,
        trim(concat(site.first_name, ' ', site.last_name), ' ') AS site_name,
        coalesce(@emails(site), []) AS site_emails, coalesce(@landlines(site), []) AS site_phones,
        trim(concat(main.first_name, ' ', main.last_name), ' ') AS main_name,
        coalesce(@emails(main), []) AS main_emails, coalesce(@phones(main), []) AS main_phones,
        trim(concat(billing.first_name, ' ', billing.last_name), ' ') AS billing_name,
        coalesce(@emails(billing), []) AS billing_emails, coalesce(@phones(billing), []) AS billing_phones
    FROM answers WHERE job_id IS NOT NULL
)
SELECT * FROM (SELECT asked_number FROM answers) LEFT JOIN found USING (asked_number)
