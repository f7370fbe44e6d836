WITH candidates AS (FROM @sync_candidate_invoices)
SELECT invoice_number, 'candidates' AS source, amount_paid, total, invoice_status, outcome FROM candidates
UNION ALL
SELECT invoice_number, 'reports', amount_paid, total, invoice_status, outcome FROM @sync_harvested_invoices
WHERE NOT EXISTS (FROM candidates)
