WITH typed AS (
    SELECT record_id, regexp_replace(trim(job_number, ' '), '^[Nn][Ww]-', 'NW-') AS job_number FROM master_list
)
SELECT record_id, nullif(regexp_replace(job_number, '^NW-', ''), '') AS bare_number,
    'NW-' || bare_number AS display_number, lower(display_number) AS search_term, job_id, matched_by
FROM @with_document(typed)
