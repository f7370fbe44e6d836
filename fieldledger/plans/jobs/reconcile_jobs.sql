SELECT coalesce(s.number, t.job_number) AS job_number, s.status AS source_status, t.target_status, t.record_id,
    coalesce(t.records, 0) AS target_records,
    CASE
        WHEN t.job_number IS NULL THEN 'new'
        WHEN s.number IS NULL THEN 'target_only'
        WHEN s.status <> t.target_status THEN 'status_changed'
        ELSE 'same_status'
    END AS verdict
FROM @latest_feed_by_number s
FULL JOIN (
    SELECT job_number, arg_min(coalesce(job_status, ''), record_id) AS target_status, min(record_id) AS record_id,
        count(*) AS records
    FROM target_jobs WHERE job_number <> '' GROUP BY job_number
) t ON t.job_number = s.number
