WITH winners AS (
    SELECT @canonical_number(f) AS number, coalesce(nullif(status, ''), 'Unknown') AS invoice_status,
        @canonical_paid(f) AS amount_paid, @canonical_total(f) AS total,
        last_value(@instant(f.due_date)::DATE IGNORE NULLS) OVER (PARTITION BY number ORDER BY fetched_at, row_id)
            AS due_date
    FROM invoice_feed f WHERE number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT number AS invoice_number, t.record_id, w.invoice_status, t.invoice_status AS previous_status,
    coalesce(t.invoice_status NOT IN ('', w.invoice_status), false) AS status_changed, w.amount_paid, w.total,
    coalesce(w.due_date, t.due_date) AS due_date
FROM winners w LEFT JOIN @stored_invoices t ON t.invoice_number = number
