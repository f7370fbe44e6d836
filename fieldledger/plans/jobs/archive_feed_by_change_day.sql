SELECT change_day, count(*) AS row_count, count(DISTINCT job_id) AS jobs, max(fetched_at) AS last_fetched_at,
    count(*) FILTER (is_changed) AS changed_rows
FROM @archived_feed GROUP BY change_day
