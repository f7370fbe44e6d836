SELECT DISTINCT job_id, f.internal_id AS job_number, f.customer_full_name AS customer_name, f.site_address,
    f.description, @instant(quote_published_at) AS quote_sent_at,
    coalesce(nullif(c.customer.email, ''), 'No email') AS contact_email,
    coalesce(nullif(c.customer.mobile, ''), nullif(c.customer.phone, ''), 'No phone') AS contact_phone,
    'Pending' AS follow_up_status, 'https://example.org/jobs/view/' || job_id AS job_link, q.total AS quote_total,
    coalesce([item.name FOR item IN q.line_items], []) AS services
FROM @latest_feed f JOIN job_cards c USING (job_id) JOIN quote_totals q USING (quote_id)
WHERE lower(status) = 'quote sent'
    AND timezone('Pacific/Auckland', timezone('UTC', quote_sent_at))::DATE = DATE '2025-06-24'
