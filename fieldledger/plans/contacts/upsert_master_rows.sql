WITH winners AS (
    SELECT coalesce(nullif(job.internal_id, ''), 'NW-' || job.internal_job_id) AS job_number, job,
        job.billing_contact AS billing
    FROM @all_documents WHERE job_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_number ORDER BY fetched_at DESC, row_id DESC) = 1
), written AS (
    SELECT record_id, job_number,
        coalesce(nullif(job.customer.customer_full_name, ''), customer_name) AS customer_name,
        coalesce(nullif(trim(concat(billing.first_name, ' ', billing.last_name), ' '), ''), billing_contact_name)
            AS billing_contact_name,
        coalesce(nullif(@first_email_item(billing), ''), billing_contact_email) AS billing_contact_email,
        coalesce(nullif([
            item.contact_val FOR item IN billing.contact_items IF item.contact_type IN ('phone', 'phone_mob')
        ][1], ''), billing_contact_phone) AS billing_contact_phone,
        if(record_id IS NULL, 'created', 'updated') AS outcome
    FROM winners
    LEFT JOIN (SELECT * FROM master_list QUALIFY record_id = min(record_id) OVER (PARTITION BY job_number))
        USING (job_number)
)
SELECT * FROM written
UNION ALL
SELECT record_id, job_number, customer_name, billing_contact_name, billing_contact_email, billing_contact_phone,
    'untouched'
FROM master_list ANTI JOIN written USING (record_id)
