WITH found AS (
    SELECT * FROM @latest_feed
    WHERE lower(status) IN ('completed', 'invoiced', 'paid', 'closed', 'won', 'done', 'finished')
        OR regexp_matches(lower(status), 'invoice|completed|archived')
        OR regexp_matches(lower(brief_description), 'invoice|completed|archived')
), jobs AS (
    SELECT job_id, if(f.row_id IS NULL, 'board', 'search') AS source,
        coalesce(
            nullif(coalesce(job.internal_id, f.internal_id), ''), job.internal_job_id::VARCHAR, f.internal_job_id, ''
        ) AS job_number,
        coalesce(nullif(coalesce(job.job_status, f.job_status), ''), job.status_name, f.status_name, '') AS job_status,
        coalesce(job.brief_description, f.brief_description, '') AS description
    FROM found f FULL JOIN @latest_documents USING (job_id)
    WHERE f.row_id IS NOT NULL OR job_id IN (SELECT job_id FROM @board_mentions)
)
SELECT * EXCLUDE (previous_status) FROM @with_job_outcome(jobs)
