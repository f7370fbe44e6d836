SELECT *, out_of_date AND NOT modified_since AND NOT created_since AS missed
FROM (
    SELECT number AS job_number,
        coalesce(@instant(date_last_modified) >= @sync_cutoff, false) AS modified_since,
        coalesce(@instant(created_at)::DATE >= @sync_cutoff::DATE, false) AS created_since,
        fetched_at >= @sync_cutoff AS polled_since,
        t.record_id IS NULL OR coalesce(t.job_status, '') <> status AS out_of_date
    FROM @latest_feed_by_number LEFT JOIN @stored_jobs t ON t.job_number = number
)
WHERE modified_since OR created_since OR polled_since OR out_of_date
