SELECT row_id, fetched_at, endpoint, team_id, pos, invoice
FROM (SELECT *, unnest(invoices) AS invoice, generate_subscripts(invoices, 1) - 1 AS pos FROM @invoice_list_pages)
WHERE json_type(invoice) = 'OBJECT'
