SELECT status, count(valid_to) AS closed_spells,
    avg(epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6 AS mean_days,
    max(epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6 AS max_days,
    count(*) - count(valid_to) AS waiting_jobs,
    min(valid_from) FILTER (valid_to IS NULL) AS waiting_since
FROM @job_status_history GROUP BY status
