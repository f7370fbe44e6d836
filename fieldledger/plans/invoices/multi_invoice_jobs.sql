SELECT job_number, count(*) AS record_count, count(DISTINCT nullif(invoice_number, '')) AS distinct_invoices,
    first(invoice_number ORDER BY invoice_date NULLS LAST, record_id) AS first_invoice_number,
    sum(total)::DECIMAL(28, 2) AS total_sum
FROM target_invoices WHERE job_number <> '' GROUP BY job_number HAVING count(*) > 1
