SELECT job_id,
    CASE WHEN m IS NOT NULL AND b IS NOT NULL THEN m.id IS NOT DISTINCT FROM b.id END AS main_is_billing,
    CASE WHEN s IS NOT NULL AND m IS NOT NULL THEN coalesce(
        s.first_name <> '' AND lower(s.first_name) = lower(m.first_name)
        AND lower(coalesce(s.last_name, '')) = lower(coalesce(m.last_name, '')), false
    ) END AS site_is_main,
    CASE WHEN s IS NOT NULL AND b IS NOT NULL THEN coalesce(
        s.first_name <> '' AND lower(s.first_name) = lower(b.first_name)
        AND lower(coalesce(s.last_name, '')) = lower(coalesce(b.last_name, '')), false
    ) END AS site_is_billing
FROM (
    SELECT job_id, job.site_address AS s, job.main_contact AS m, job.billing_contact AS b FROM @latest_documents
)
