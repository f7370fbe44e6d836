SELECT job_id, row_id,
    lag(status) OVER (PARTITION BY job_id ORDER BY changed_at, fetched_at, row_id) AS previous_status,
    status AS new_status, changed_at
FROM (
    SELECT DISTINCT job_id, row_id, fetched_at, status, coalesce(@instant(date_last_modified), fetched_at) AS changed_at
    FROM @feed_rows WHERE job_id IS NOT NULL AND status <> ''
)
QUALIFY previous_status <> new_status
