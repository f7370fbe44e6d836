SELECT *, greatest(modified, created)::DATE AS change_day,
    coalesce(modified >= @sync_cutoff OR created::DATE >= @sync_cutoff::DATE, false) AS is_changed
FROM (
    SELECT DISTINCT ON (row_id) * REPLACE (timezone('UTC', fetched_at) AS fetched_at),
        @instant(date_last_modified) AS modified, @instant(created_at) AS created
    FROM job_feed
)
