WITH typed AS (
    SELECT * REPLACE (regexp_replace(trim(job_number, ' '), '^[Nn][Ww]-', 'NW-') AS job_number) FROM master_list
), records AS (
    SELECT job.customer_id, record_id, last_modified, customer_name, billing_contact_email, billing_contact_phone
    FROM @with_document(typed)
), offers AS (
    SELECT customer_id, field, first(value ORDER BY last_modified DESC NULLS LAST, record_id DESC) AS value,
        count(DISTINCT value) > 1 AS conflicts
    FROM (
        SELECT *, unnest(['customer_name', 'email', 'phone']) AS field,
            trim(unnest([customer_name, billing_contact_email, billing_contact_phone]), ' ') AS value
        FROM records
    )
    WHERE value <> '' AND NOT starts_with(value, 'NW-')
    GROUP BY ALL
), fields AS (
    SELECT customer_id, field, old, coalesce(value, old) AS new, conflicts
    FROM (
        SELECT customer_id, unnest(['customer_name', 'email', 'phone']) AS field,
            unnest([customer_name, email, phone]) AS old
        FROM @export_customer_directory
    )
    LEFT JOIN offers USING (customer_id, field)
)
SELECT customer_id, max(new) FILTER (field = 'customer_name') AS customer_name,
    max(new) FILTER (field = 'email') AS email, max(new) FILTER (field = 'phone') AS phone,
    (SELECT count(*) FROM records WHERE records.customer_id = fields.customer_id) AS list_records,
    coalesce(list(field ORDER BY field) FILTER (new IS DISTINCT FROM old), []) AS changed_fields,
    coalesce(list(field ORDER BY field) FILTER (conflicts), []) AS conflicting_fields
FROM fields GROUP BY customer_id
