SELECT coalesce(nullif(status, ''), 'Unknown') AS status, nullif(job_type_name, '') AS job_type, count(*) AS job_count
FROM @latest_feed GROUP BY 1, 2
