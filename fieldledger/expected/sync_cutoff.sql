SELECT coalesce(timezone('UTC', max(start_time)), TIMESTAMP '2025-06-30')
FROM run_log WHERE step_name = 'incremental' AND success
