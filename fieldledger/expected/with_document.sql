-- The records of a table, each with the document that its job_number names.
SELECT t.*, d.job_id, d.job, d.payload, coalesce(d.job.site_address, d.payload.site_contact) AS site, d.matched_by
FROM $1 t
LEFT JOIN (
    SELECT *, 'number' AS matched_by, job.internal_job_id::VARCHAR AS bare FROM @all_documents
    UNION ALL
    SELECT *, 'id', job_id::VARCHAR FROM @all_documents
) d ON d.bare = regexp_replace(t.job_number, '^NW-', '')
QUALIFY row_number() OVER (
    PARTITION BY t.record_id
    ORDER BY (d.matched_by = 'number') = starts_with(t.job_number, 'NW-') DESC, d.fetched_at DESC, d.row_id DESC
) = 1
