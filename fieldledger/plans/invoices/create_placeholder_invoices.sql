WITH jobs AS (
    SELECT *, regexp_matches(lower(status), 'quote sent|active') AS is_open FROM @latest_feed_by_number
), candidates AS (
    SELECT * FROM jobs
    QUALIFY if(
        bool_or(is_open) OVER (),
        is_open,
        row_number() OVER (ORDER BY @instant(created_at) DESC NULLS LAST, row_id) <= 20
    )
)
SELECT 'WO-' || number AS invoice_number, number AS job_number, DATE '2025-07-01' AS invoice_date,
    DATE '2025-07-31' AS due_date, 0.01::DECIMAL(18, 2) AS total, 0::DECIMAL(18, 2) AS amount_paid,
    'Ready to invoice' AS invoice_status,
    coalesce(nullif(customer_full_name, ''), nullif(customer_name, ''), 'Unknown Customer') AS customer_name,
    coalesce(brief_description, '') AS description, coalesce(site_address, 'Unknown') AS site_address
FROM candidates ANTI JOIN target_invoices t ON t.job_number = number
