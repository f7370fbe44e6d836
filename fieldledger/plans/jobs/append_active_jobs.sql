SELECT record_id, job_number, customer_name, description, job_type, job_status, site_address, created_date,
    has_active_works_order
FROM target_jobs
UNION ALL
SELECT NULL, job ->> 'internal_id', job ->> 'customer_full_name', job ->> 'description',
    coalesce(nullif(job ->> 'job_type_name', ''), 'Unknown'), job ->> 'job_status', job ->> 'site_address',
    DATE '2025-07-01', false
FROM @job_listings
