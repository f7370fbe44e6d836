SELECT * FROM target_invoices WHERE invoice_number <> ''
QUALIFY record_id = min(record_id) OVER (PARTITION BY invoice_number)
