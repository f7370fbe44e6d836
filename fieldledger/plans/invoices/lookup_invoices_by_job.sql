WITH listed AS (SELECT job_number FROM master_list WHERE job_number <> ''), wanted AS (
    SELECT job_number FROM listed
    UNION
    SELECT job_number FROM target_invoices WHERE job_number <> '' AND NOT EXISTS (SELECT 1 FROM listed)
)
SELECT job_number, count(record_id) AS record_count,
    coalesce(list(record_id ORDER BY record_id) FILTER (record_id IS NOT NULL), []) AS record_ids,
    coalesce(list(invoice_number ORDER BY record_id) FILTER (record_id IS NOT NULL), []) AS invoice_numbers
FROM wanted LEFT JOIN target_invoices USING (job_number) GROUP BY job_number
