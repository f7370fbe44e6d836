WITH waiting AS @board_invoice_ids, orders AS (
    SELECT * FROM works_orders WHERE works_order_id IN (SELECT id FROM waiting WHERE kind = 'works_order')
), invoices AS (
    SELECT 'invoice' AS source, id AS source_id, 1 AS pos, f.id, invoice_number, doc_number, status, amount_paid,
        amount, total, draft_claim_amount_incl_tax
    FROM invoice_feed f WHERE id IN (SELECT id FROM waiting WHERE kind = 'customer_invoice')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, row_id DESC) = 1
    UNION ALL
    SELECT 'embedded', works_order_id, pos, i.id, i.invoice_number, i.doc_number, i.status, i.amount_paid,
        i.amount, i.total, i.draft_claim_amount_incl_tax
    FROM (
        SELECT works_order_id, unnest(carried) AS i, generate_subscripts(carried, 1) AS pos
        FROM (SELECT works_order_id, coalesce(invoices, [invoice]) AS carried FROM orders)
    )
), offered AS (
    SELECT @canonical_number(i) AS invoice_number, source, source_id, pos, @canonical_paid(i) AS amount_paid,
        @canonical_total(i) AS total, coalesce(nullif(status, ''), 'Unknown') AS invoice_status
    FROM invoices i
    UNION ALL
    SELECT coalesce(nullif(order_number, ''), @positive(works_order_id)::VARCHAR), 'works_order', works_order_id, 1,
        0.01, coalesce(@positive(total), 0.01), 'Ready to invoice'
    FROM orders WHERE invoice IS NULL AND invoices IS NULL
), winners AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY source = 'invoice', source_id DESC, pos DESC) = 1
)
SELECT * EXCLUDE (pos, record_id) FROM @with_invoice_outcome(winners)
