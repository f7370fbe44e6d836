SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at),
    coalesce(nullif(internal_id, ''), internal_job_id, '') AS number,
    coalesce(nullif(job_status, ''), status_name, '') AS status
FROM job_feed
