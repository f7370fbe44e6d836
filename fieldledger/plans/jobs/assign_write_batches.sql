WITH arrivals AS (
    SELECT job_id, fetched_at, row_id FROM job_feed WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, row_id) = 1
)
SELECT job_id, seq, (seq - 1) // 50 + 1 AS batch_no, ((seq - 1) % 50 + 1)::INT AS position,
    ((seq - 1) % 50 // 10 + 1)::INT AS group_no
FROM (SELECT job_id, row_number() OVER (ORDER BY fetched_at, row_id) AS seq FROM arrivals)
