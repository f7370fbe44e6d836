WITH seen AS (
    SELECT job_id, lower(trim(status, ' ')) AS status, coalesce(@instant(date_last_modified), fetched_at) AS happened,
        fetched_at, row_id
    FROM @feed_rows WHERE job_id IS NOT NULL AND trim(status, ' ') <> ''
), starts AS (
    SELECT *, lag(status) OVER (PARTITION BY job_id ORDER BY happened, fetched_at, row_id) AS previous_status
    FROM seen QUALIFY previous_status IS DISTINCT FROM status
)
SELECT job_id, row_number() OVER in_time AS seq, status, previous_status, happened AS valid_from,
    lead(happened) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY job_id ORDER BY happened, fetched_at, row_id)
