WITH stored AS (
    SELECT record_id, invoice_number, nullif(regexp_replace(upper(trim(job_number, ' ')), '^NW-', ''), '') AS job_key
    FROM target_invoices
)
SELECT *, CASE
    WHEN job_key IS NULL THEN 'no_job'
    WHEN job_key IN (SELECT job_key FROM stored WHERE invoice_number <> '' AND NOT starts_with(invoice_number, 'WO-'))
        THEN 'superseded'
    WHEN job_key IN (SELECT regexp_replace(upper(trim(job_number, ' ')), '^NW-', '') FROM invoice_feed)
        THEN 'invoiced_at_source'
    WHEN record_id > min(record_id) OVER (PARTITION BY job_key) THEN 'duplicate'
    ELSE 'open'
END AS verdict
FROM stored WHERE starts_with(invoice_number, 'WO-')
