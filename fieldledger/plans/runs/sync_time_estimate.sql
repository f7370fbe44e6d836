WITH pending(step_name, pending_records) AS (
    SELECT 'active-jobs', count(*) FROM @sync_active_jobs WHERE outcome IN ('created', 'updated')
    UNION ALL
    SELECT 'board-jobs', count(*) FROM @sync_board_jobs WHERE outcome IN ('created', 'updated')
    UNION ALL
    SELECT 'invoices', count(*) FROM @sync_job_invoices
    UNION ALL
    SELECT 'contact-backfill', count(*) FROM @backfill_recent_contacts WHERE outcome = 'updated'
), speeds AS (
    SELECT step_name, sum(duration_seconds) / sum(total) AS seconds_per_record
    FROM (SELECT DISTINCT * FROM run_log) WHERE success AND total > 0 AND duration_seconds IS NOT NULL
    GROUP BY step_name
)
SELECT *, pending_records * seconds_per_record / 60 AS estimated_minutes FROM pending LEFT JOIN speeds USING (step_name)
