WITH named AS (
    SELECT *, unnest([
        nullif(id, 0)::VARCHAR, nullif(invoice_id, 0)::VARCHAR,
        trim(public_id, ' '), trim(invoice_number, ' '), trim(doc_number, ' ')
    ]) AS alias
    FROM invoice_feed
), invoices AS (
    SELECT job_number, lower(trim(status, ' ')) AS status, DATE '2025-07-01' - (@instant(due_date))::DATE AS days,
        coalesce(nullif(total, 0), nullif(claim_amount_incl_tax, 0), amount, 0)::DECIMAL(28, 2)
            - coalesce(nullif(amount_paid, 0), paid_amount, 0) AS balance
    FROM named JOIN @link_invoice_aliases USING (alias)
    QUALIFY row_number() OVER (PARTITION BY invoice_key ORDER BY fetched_at DESC, row_id DESC) = 1
), customers AS (
    SELECT internal_id AS job_number, customer_id FROM job_feed WHERE customer_id IS NOT NULL AND internal_id <> ''
    QUALIFY row_number() OVER (PARTITION BY internal_id ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT customer_id, count(*) AS open_invoices, sum(balance)::DECIMAL(28, 2) AS outstanding,
    sum(if(days <= 0, balance, 0))::DECIMAL(28, 2) AS not_due,
    sum(if(days BETWEEN 1 AND 30, balance, 0))::DECIMAL(28, 2) AS overdue_1_30,
    sum(if(days BETWEEN 31 AND 60, balance, 0))::DECIMAL(28, 2) AS overdue_31_60,
    sum(if(days BETWEEN 61 AND 90, balance, 0))::DECIMAL(28, 2) AS overdue_61_90,
    sum(if(days > 90, balance, 0))::DECIMAL(28, 2) AS overdue_over_90,
    sum(if(days IS NULL, balance, 0))::DECIMAL(28, 2) AS undated
FROM invoices LEFT JOIN customers USING (job_number)
WHERE balance > 0 AND coalesce(status, '') NOT IN ('draft', 'paid', 'voided')
GROUP BY customer_id
