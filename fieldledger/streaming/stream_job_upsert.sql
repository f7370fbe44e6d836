WITH winners AS (
    SELECT *, coalesce(@instant(date_last_modified), fetched_at) AS as_of FROM @feed_rows WHERE number <> ''
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY as_of DESC, fetched_at DESC, row_id DESC) = 1
), written AS (
    SELECT t.record_id, number AS job_number, status AS job_status,
        coalesce(nullif(customer_full_name, ''), w.customer_name, '') AS customer_name,
        coalesce(brief_description, '') AS description, coalesce(nullif(job_type_name, ''), 'Unknown') AS job_type,
        as_of, if(t.record_id IS NULL, 'created', 'updated') AS outcome
    FROM winners w LEFT JOIN @stored_jobs t ON t.job_number = number
)
SELECT * FROM written
UNION ALL
SELECT record_id, job_number, job_status, customer_name, description, job_type, NULL, 'untouched'
FROM target_jobs ANTI JOIN written USING (record_id)
