SELECT *, (row_number() OVER (ORDER BY job_count DESC, status))::INT AS rank
FROM (
    SELECT coalesce(nullif(status, ''), 'Unknown') AS status, count(*) AS job_count,
        list_sort(list_distinct(list(nullif(job_type_name, '')))) AS job_types
    FROM @latest_feed GROUP BY 1
)
