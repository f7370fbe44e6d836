-- For targets with their declared columns: the jobs table has all three, and the master list a billing address.
WITH invoices AS (
    SELECT record_id, regexp_replace(trim(job_number, ' '), '^[Nn][Ww]-', 'NW-') AS job_number FROM target_invoices
), contacts AS (
    SELECT record_id, regexp_replace(trim(job_number, ' '), '^[Nn][Ww]-', 'NW-') AS job_number, billing_address
    FROM master_list
), addresses AS (
    SELECT job_id, suburb, city, full_sync_address FROM @site_address_text JOIN @billing_address_choice USING (job_id)
)
SELECT 'target_jobs' AS table_name, record_id, suburb, city, billing_address, 'unchanged' AS outcome FROM target_jobs
UNION ALL
SELECT 'target_invoices', record_id, suburb, city, full_sync_address, if(job_id IS NULL, 'unmatched', 'filled')
FROM @with_document(invoices) LEFT JOIN addresses USING (job_id)
UNION ALL
SELECT 'master_list', record_id, suburb, city, billing_address, if(job_id IS NULL, 'unmatched', 'filled')
FROM @with_document(contacts) LEFT JOIN addresses USING (job_id)
