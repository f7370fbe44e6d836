SELECT row_id, fetched_at, job_id, payload, job,
    coalesce(nullif(job.internal_id, ''), job.internal_job_id::VARCHAR, '') AS number,
    coalesce(nullif(job.job_status, ''), job.status_name, '') AS status
FROM (SELECT *, payload.job_card.job AS job FROM job_details)
WHERE api_result = 'success' AND job IS NOT NULL
