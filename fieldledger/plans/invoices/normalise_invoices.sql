SELECT DISTINCT row_id, @canonical_number(f) AS invoice_number,
    coalesce(nullif(reference, ''), doc_ref, '') AS invoice_reference,
    coalesce(nullif(customer_name, ''), customer_full_name, '') AS customer_name,
    coalesce(nullif(status, ''), 'Unknown') AS invoice_status,
    @canonical_paid(f) AS amount_paid, @canonical_total(f) AS total,
    coalesce(@instant(f.issued)::DATE, DATE '2025-07-01') AS invoice_date,
    @instant(f.due_date)::DATE AS due_date, @instant(f.created_at)::DATE AS creation_date,
    coalesce(lower(status) = 'paid' OR (is_final AND is_sent), false) AS done
FROM (SELECT *, coalesce(nullif(doc_date, ''), nullif(created_at, ''), invoice_date) AS issued FROM invoice_feed) f
WHERE @canonical_number(f) IS NOT NULL
