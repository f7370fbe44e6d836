FROM @sync_incremental_jobs
