SELECT run_id, count(*) AS step_count, timezone('UTC', min(start_time)) AS started_at,
    coalesce(sum(duration_seconds), 0) AS total_seconds,
    coalesce(sum(total) FILTER (contains(step_name, 'jobs')), 0)::BIGINT AS jobs_synced,
    coalesce(sum(total) FILTER (step_name = 'invoices'), 0)::BIGINT AS invoices_synced,
    coalesce(sum(total), 0)::BIGINT AS records, coalesce(sum(errors), 0)::BIGINT AS errors,
    bool_and(success IS TRUE) AS success, total_seconds / nullif(records, 0) AS seconds_per_record
FROM (SELECT DISTINCT * FROM run_log) GROUP BY run_id
