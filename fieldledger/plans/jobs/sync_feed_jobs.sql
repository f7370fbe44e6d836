SELECT s.number AS job_number, t.record_id, t.job_status AS previous_status, s.status AS job_status,
    t.record_id IS NOT NULL AND coalesce(t.job_status, '') <> s.status AS status_changed,
    if(t.record_id IS NULL, 'created', 'updated') AS outcome
FROM @latest_feed_by_number s LEFT JOIN @stored_jobs t ON t.job_number = s.number
