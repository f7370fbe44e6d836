WITH money AS (
    SELECT job_id,
        coalesce(first(total_claimed ORDER BY fetched_at DESC, row_id DESC) FILTER (total_claimed NOTNULL), 0)
            AS claimed,
        coalesce(first(total_paid ORDER BY fetched_at DESC, row_id DESC) FILTER (total_paid NOTNULL), 0) AS paid,
        min(coalesce(@instant(date_last_modified), fetched_at)) FILTER (total_claimed > 0) AS billed_at
    FROM @feed_rows GROUP BY job_id
), jobs AS (
    SELECT claimed, paid, @instant(created_at) AS created,
        date_trunc('month', timezone('Pacific/Auckland', timezone('UTC', created)))::DATE AS month,
        coalesce(nullif(lower(trim(job_type_name, ' ')), ''), 'unknown') AS job_type,
        (epoch_us(billed_at) - epoch_us(created))::DOUBLE AS micros
    FROM @latest_feed JOIN money USING (job_id)
)
SELECT ['month_type', 'month', 'type', 'all'][grouping(month, job_type) + 1] AS level, month, job_type,
    count(*) AS jobs, count(*) FILTER (claimed > 0) AS billed_jobs,
    sum(claimed)::DECIMAL(28, 2) AS claimed, sum(paid)::DECIMAL(28, 2) AS paid,
    median(micros) / 86400e6 AS median_days_to_bill
FROM jobs GROUP BY CUBE (month, job_type) HAVING count(*) > 0
