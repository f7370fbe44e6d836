WITH laid AS (
    SELECT job_id, job,
        coalesce(job.internal_id, internal_id) AS internal_id,
        coalesce(job.internal_job_id::VARCHAR, internal_job_id) AS internal_job_id,
        coalesce(job.customer_full_name, customer_full_name) AS full_name,
        coalesce(job.customer_name, customer_name) AS short_name,
        coalesce(job.brief_description, brief_description) AS brief_description,
        coalesce(job.job_type_name, job_type_name) AS job_type_name,
        coalesce(job.job_status, job_status) AS job_status,
        coalesce(job.status_name, status_name) AS status_name,
        coalesce(job.created_at, created_at) AS created_at
    FROM @latest_feed LEFT JOIN @latest_documents USING (job_id)
)
SELECT job_id, job IS NOT NULL AS has_detail,
    coalesce(nullif(internal_id, ''), internal_job_id, '') AS job_number,
    coalesce(nullif(full_name, ''), nullif(short_name, ''), job.customer.customer_full_name, '') AS customer_name,
    coalesce(brief_description, '') AS description,
    coalesce(nullif(job_type_name, ''), 'Unknown') AS job_type,
    coalesce(nullif(job_status, ''), status_name, '') AS job_status,
    if(coalesce(created_at, '') = '', DATE '2025-07-01', @instant(created_at)::DATE) AS created_date,
    nullif(job.long_description, '') AS detailed_description
FROM laid
