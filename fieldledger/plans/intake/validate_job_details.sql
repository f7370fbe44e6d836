SELECT row_id, job_id, CASE
    WHEN problem IS NOT NULL THEN problem
    WHEN row_number() OVER (PARTITION BY job_id, problem ORDER BY fetched_at DESC, row_id DESC) > 1 THEN 'superseded'
    ELSE 'valid'
END AS verdict
FROM (
    SELECT *, CASE
        WHEN api_result IS DISTINCT FROM 'success' THEN 'failed'
        WHEN payload IS NULL THEN 'no_payload'
        WHEN payload.job_card.job IS NULL THEN 'no_job'
        WHEN coalesce(payload.job_card.job.internal_id, '') = '' AND coalesce(payload.job_card.job.internal_job_id, 0) = 0
            THEN 'no_number'
    END AS problem
    FROM job_details
)
