WITH board AS (
    SELECT * FROM @sync_board_jobs WHERE outcome IN ('created', 'updated')
), active AS (
    SELECT job_id, number, status, job AS listed, number IN (SELECT job_number FROM @stored_jobs) AS is_stored
    FROM @job_listings WHERE number <> ''
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, row_id DESC, pos DESC) = 1
)
SELECT 'jobs' AS table_name, job_number AS business_key, 'board' AS branch, job_status AS status, outcome FROM board
UNION ALL
SELECT 'jobs', a.number, 'active',
    if(is_stored, a.status, coalesce(
        nullif(coalesce(job.job_status, listed ->> 'job_status'), ''), job.status_name, listed ->> 'status_name', ''
    )),
    if(is_stored, 'updated', 'created')
FROM active a LEFT JOIN @latest_documents USING (job_id) WHERE a.number NOT IN (SELECT job_number FROM board)
UNION ALL
SELECT 'invoices', invoice_number, 'invoices', invoice_status, outcome FROM @sync_invoice_lists
