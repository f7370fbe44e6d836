SELECT DISTINCT row_id, column_name, number AS internal_id, cell
FROM (
    UNPIVOT (SELECT *, internal_id AS number FROM job_feed)
    ON internal_id, internal_job_id, brief_description, description, job_status, status_name, job_type_name,
        customer_full_name, customer_name, site_address, created_at, date_last_modified
    INTO NAME column_name VALUE cell
)
WHERE regexp_matches(cell, '2025-05-0[123]')
