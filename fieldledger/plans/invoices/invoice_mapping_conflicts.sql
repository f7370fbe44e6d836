SELECT *, len(list_distinct([key_full, key_discovery, key_incremental, key_step]))::INT AS distinct_keys,
    greatest(total_full, total_discovery, total_incremental, total_step)::DECIMAL(27, 2)
    - least(total_full, total_discovery, total_incremental, total_step) AS total_spread
FROM (
    SELECT DISTINCT row_id,
        coalesce(nullif(invoice_number, ''), nullif(doc_number, '')) AS key_full,
        coalesce(key_full, nullif(id, 0)::VARCHAR) AS key_discovery,
        coalesce(nullif(public_id, ''), nullif(invoice_number, ''), nullif(id, 0)::VARCHAR) AS key_incremental,
        coalesce(nullif(id, 0)::VARCHAR, nullif(invoice_id, 0)::VARCHAR, nullif(invoice_number, '')) AS key_step,
        coalesce(nullif(total, 0), nullif(amount_paid, 0), amount, 0) AS total_full,
        @canonical_total(f) AS total_discovery,
        coalesce(nullif(claim_amount_incl_tax, 0), claim_amount, 0) AS total_incremental,
        coalesce(nullif(total, 0), nullif(amount, 0), 0.01) AS total_step
    FROM invoice_feed f
)
