SELECT customer_id,
    first(name ORDER BY fetched_at DESC, row_id DESC) FILTER (name <> '') AS customer_name,
    count(*) AS job_count, count(DISTINCT nullif(lower(trim(site_address, ' ')), '')) AS site_count,
    min(created) AS first_job_at, max(created) AS last_job_at,
    arg_max(email, job_id) FILTER (email <> '') AS email, arg_max(phone, job_id) FILTER (phone <> '') AS phone
FROM (
    SELECT *, coalesce(nullif(customer_full_name, ''), customer_name) AS name, @instant(created_at) AS created
    FROM @latest_feed
)
LEFT JOIN (
    SELECT DISTINCT job_id, c.customer.email, coalesce(nullif(c.customer.mobile, ''), c.customer.phone) AS phone
    FROM job_cards c
) USING (job_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
