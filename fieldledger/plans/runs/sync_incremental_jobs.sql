SELECT f.number AS job_number, reason, f.status AS job_status,
    if(job IS NULL, t.customer_name, coalesce(job.customer_name, '')) AS customer_name,
    coalesce(nullif(job.long_description, ''), t.detailed_description) AS detailed_description,
    t.record_id, if(t.record_id IS NULL, 'created', 'updated') AS outcome
FROM (
    SELECT *, CASE
        WHEN @instant(date_last_modified) >= @sync_cutoff THEN 'modified'
        WHEN @instant(created_at)::DATE >= @sync_cutoff::DATE THEN 'new'
    END AS reason
    FROM @latest_feed_by_number
) f
LEFT JOIN @latest_documents USING (job_id)
LEFT JOIN @stored_jobs t ON t.job_number = f.number
WHERE reason IS NOT NULL
