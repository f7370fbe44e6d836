SELECT job_number, unnest(record_ids) AS record_id, unnest(invoice_numbers) AS invoice_number FROM @lookup_invoices_by_job
