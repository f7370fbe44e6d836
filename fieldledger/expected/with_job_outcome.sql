-- Jobs by id, each with what a sync does to its number.
SELECT j.*, t.record_id, t.job_status AS previous_status,
    CASE
        WHEN j.job_number IS NULL THEN 'no_detail'
        WHEN j.job_number = '' THEN 'no_number'
        WHEN j.job_id < max(j.job_id) OVER (PARTITION BY j.job_number) THEN 'superseded'
        WHEN t.record_id IS NOT NULL THEN 'updated'
        ELSE 'created'
    END AS outcome
FROM $1 j LEFT JOIN @stored_jobs t ON t.job_number = j.job_number
