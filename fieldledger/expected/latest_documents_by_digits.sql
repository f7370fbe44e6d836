SELECT *, job.internal_job_id::VARCHAR AS digits FROM @all_documents
QUALIFY row_number() OVER (PARTITION BY job.internal_job_id ORDER BY fetched_at DESC, row_id DESC) = 1
