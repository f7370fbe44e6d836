SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS deliveries,
    count(DISTINCT (job_id, modified)) AS changes, count(DISTINCT job_id) AS jobs
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, modified) - to_minutes(unnest([0, 15])) AS window_start
    FROM (SELECT job_id, @instant(date_last_modified) AS modified FROM job_feed)
    WHERE job_id IS NOT NULL AND modified IS NOT NULL
)
GROUP BY window_start
