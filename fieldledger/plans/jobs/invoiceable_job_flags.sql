SELECT job_id, status,
    regexp_matches(lower(status), 'completed|invoiced|paid') AS status_contains,
    coalesce(job_status IN ('Completed', 'Invoiced', 'Won', 'Paid'), false) AS status_exact,
    coalesce(regexp_matches(lower(status_name), 'complete|invoiced|paid'), false) AS status_pattern,
    coalesce(total_claimed > 0 OR total_paid > 0 OR invoice_count > 0 OR has_invoice, false) AS financial_activity
FROM @latest_feed
