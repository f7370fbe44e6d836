WITH written AS (
    SELECT 'jobs' AS table_name, job_number AS business_key, job_status AS status, 1 AS step
    FROM @sync_all_board_ids WHERE outcome IN ('created', 'updated')
    UNION ALL
    SELECT 'jobs', job_number, job_status, 2 FROM @sync_board_jobs WHERE outcome IN ('created', 'updated')
    UNION ALL
    SELECT 'invoices', invoice_number, invoice_status, 3 FROM @sync_invoice_lists
), stored AS (
    SELECT 'jobs' AS table_name, job_number AS business_key, job_status AS status, record_id FROM target_jobs
    UNION ALL
    SELECT 'invoices', invoice_number, invoice_status, record_id FROM target_invoices
)
SELECT table_name, business_key, coalesce(w.status, s.status) AS status, coalesce(s.records, 1) AS row_count,
    CASE WHEN s.records IS NULL THEN 'created' WHEN w.status IS NULL THEN 'untouched' ELSE 'updated' END AS outcome
FROM (SELECT table_name, business_key, arg_max(status, step) AS status FROM written GROUP BY ALL) w
FULL JOIN (
    SELECT table_name, business_key, first(status ORDER BY record_id) AS status, count(*) AS records
    FROM stored WHERE business_key <> '' GROUP BY ALL
) s USING (table_name, business_key)
