SELECT * FROM target_jobs WHERE job_number <> ''
QUALIFY record_id = min(record_id) OVER (PARTITION BY job_number)
