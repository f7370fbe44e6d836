WITH mentions AS @board_mentions, jobs AS (
    SELECT job_id, 'board' AS source, number AS job_number, status AS job_status,
        CASE WHEN job IS NOT NULL THEN coalesce(nullif(job.job_type_name, ''), 'Unknown') END AS job_type
    FROM (SELECT DISTINCT job_id FROM mentions) LEFT JOIN @latest_documents USING (job_id)
    UNION ALL
    SELECT job_id, 'list', number, status, coalesce(nullif(job ->> 'job_type_name', ''), 'Unknown')
    FROM @job_listings
    WHERE job_id IS NOT NULL
        AND team_id NOT IN (SELECT team_id FROM mentions) AND job_id NOT IN (SELECT job_id FROM mentions)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, row_id DESC, pos DESC) = 1
)
SELECT * EXCLUDE (previous_status) FROM @with_job_outcome(jobs)
