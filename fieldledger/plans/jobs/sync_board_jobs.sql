WITH places AS (
    SELECT * FROM (SELECT *, unnest(ids) AS job_id FROM @board_sections) WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, row_id DESC, stage, section) = 1
), jobs AS (
    SELECT job_id, stage, section, number AS job_number, status AS job_status,
        CASE WHEN job IS NOT NULL THEN coalesce(
            nullif(job.customer_full_name, ''), nullif(job.customer_name, ''), job.customer.customer_full_name, ''
        ) END AS customer_name
    FROM places LEFT JOIN @latest_documents USING (job_id)
)
SELECT * FROM @with_job_outcome(jobs)
