WITH hits AS (
    SELECT * FROM job_search_hits
    QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY fetched_at DESC, row_id) = 1
), judged AS (
    SELECT t, h, CASE
        WHEN coalesce(t.job_number, '') = '' OR (t.description <> '' AND t.customer_name <> '' AND t.site_address <> '')
            THEN 'skipped'
        WHEN h.row_id IS NULL THEN 'not_found'
        ELSE 'updated'
    END AS outcome
    FROM target_invoices t LEFT JOIN hits h ON h.search_term = 'nw-' || regexp_replace(lower(t.job_number), '^nw-', '')
)
SELECT t.record_id, t.job_number,
    if(outcome = 'updated', coalesce(h.customer_full_name, ''), t.customer_name) AS customer_name,
    if(outcome = 'updated', coalesce(h.brief_description, ''), t.description) AS description,
    if(outcome = 'updated', coalesce(nullif(h.site_visit_title, ''), 'Unknown'), t.site_address) AS site_address,
    if(outcome = 'updated', coalesce(h.job_status_name, ''), t.job_status) AS job_status,
    outcome
FROM judged
