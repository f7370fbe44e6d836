SELECT i.*, t.record_id, if(t.record_id IS NULL, 'created', 'updated') AS outcome
FROM $1 i LEFT JOIN @stored_invoices t ON t.invoice_number = i.invoice_number
WHERE i.invoice_number IS NOT NULL
