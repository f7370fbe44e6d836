WITH invoices AS (
    SELECT * FROM target_invoices
    WHERE job_number <> '' AND invoice_number <> '' AND NOT starts_with(invoice_number, 'WO-')
    QUALIFY record_id = min(record_id) OVER (PARTITION BY job_number, invoice_number)
), quotes AS (
    SELECT DISTINCT job_id, internal_id AS job_number, total AS quoted,
        subtotal = coalesce(list_sum([item.total FOR item IN line_items]), 0) AS lines_add_up
    FROM job_cards JOIN quote_totals USING (quote_id)
)
SELECT job_id, job_number, quoted, lines_add_up, count(record_id) AS invoice_count,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS invoiced, coalesce(sum(amount_paid), 0)::DECIMAL(28, 2) AS paid,
    (quoted - invoiced)::DECIMAL(28, 2) AS unbilled, (invoiced - paid)::DECIMAL(28, 2) AS outstanding
FROM quotes LEFT JOIN invoices USING (job_number) GROUP BY job_id, job_number, quoted, lines_add_up
