WITH winners AS (
    SELECT *, job ->> 'created_at' AS created_at FROM @job_listings WHERE number <> ''
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, row_id DESC, pos DESC) = 1
), written AS (
    SELECT t.record_id, number AS job_number,
        coalesce(nullif(job ->> 'customer_full_name', ''), job ->> 'customer_name', '') AS customer_name,
        coalesce(job ->> 'brief_description', '') AS description,
        coalesce(nullif(job ->> 'job_type_name', ''), 'Unknown') AS job_type,
        status AS job_status,
        coalesce(job ->> 'site_address', '') AS site_address,
        if(coalesce(created_at, '') = '', DATE '2025-07-01', @instant(created_at)::DATE) AS created_date,
        t.detailed_description,
        if(t.record_id IS NULL, 'created', 'updated') AS outcome
    FROM winners LEFT JOIN @stored_jobs t ON t.job_number = number
)
SELECT * FROM written
UNION ALL
SELECT record_id, job_number, customer_name, description, job_type, job_status, site_address, created_date,
    detailed_description, 'untouched'
FROM target_jobs ANTI JOIN written USING (record_id)
