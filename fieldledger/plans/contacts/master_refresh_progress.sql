WITH first_answers AS (
    SELECT job_id, fetched_at::TIMESTAMPTZ AS done_at,
        (api_result = 'success' AND payload.job_card.job IS NOT NULL) IS NOT TRUE AS has_failed
    FROM (SELECT * REPLACE (make_timestamptz(epoch_us(fetched_at)) AS fetched_at) FROM job_details)
    WHERE fetched_at >= TIMESTAMPTZ '2025-06-30 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, row_id) = 1
), records AS (
    SELECT record_id, job_id, done_at, has_failed FROM @resolve_job_numbers LEFT JOIN first_answers USING (job_id)
), counts AS (
    SELECT TIMESTAMPTZ '2025-06-30 00:00:00Z' + to_minutes(15 * tick) AS as_of, 15.0::DOUBLE * tick AS elapsed_minutes,
        count(job_id) AS total, count(record_id) - count(job_id) AS unresolved,
        count(*) FILTER (epoch_us(done_at) <= epoch_us(TIMESTAMP '2025-06-30') + tick * 900000000) AS processed,
        count(*) FILTER (epoch_us(done_at) <= epoch_us(TIMESTAMP '2025-06-30') + tick * 900000000 AND has_failed) AS failed
    FROM range(1, 97) ticks(tick) LEFT JOIN records ON true GROUP BY tick
)
SELECT timezone('UTC', as_of) AS as_of, total, unresolved, processed, failed, total - processed AS remaining,
    elapsed_minutes, (total - processed) * elapsed_minutes / nullif(processed, 0) AS remaining_minutes
FROM counts
