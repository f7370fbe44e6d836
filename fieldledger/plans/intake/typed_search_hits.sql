WITH sent AS (
    SELECT row_id, default_invoice_due_days, nullif(trim(COLUMNS([
        'job_id', 'customer_id', 'customer_budget', 'longitude', 'latitude', 'on_hold', 'archived', 'deleted',
        'created_at', 'last_modified'
    ]), ' '), '')
    FROM job_search_hits
), typed AS (
    SELECT row_id,
        try_cast(regexp_extract(job_id, '^[0-9]+$') AS BIGINT) AS job_id,
        try_cast(regexp_extract(customer_id, '^[0-9]+$') AS BIGINT) AS customer_id,
        try_cast(regexp_extract(customer_budget, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 2)) AS customer_budget,
        try_cast(regexp_extract(longitude, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS longitude,
        try_cast(regexp_extract(latitude, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS latitude,
        CASE on_hold WHEN '1' THEN true WHEN '0' THEN false END AS on_hold,
        CASE archived WHEN '1' THEN true WHEN '0' THEN false END AS archived,
        CASE deleted WHEN '1' THEN true WHEN '0' THEN false END AS deleted,
        @instant(sent.created_at) AS created_at, @instant(sent.last_modified) AS last_modified,
        default_invoice_due_days AS due_terms
    FROM sent
)
SELECT typed.*, [
    name FOR name IN [
        'archived', 'created_at', 'customer_budget', 'customer_id', 'deleted', 'job_id', 'last_modified', 'latitude',
        'longitude', 'on_hold'
    ] IF (to_json(sent) ->> name) IS NOT NULL AND (to_json(typed) ->> name) IS NULL
] AS bad_fields
FROM typed JOIN sent USING (row_id)
