WITH jobs AS (
    SELECT job_id, row_number() OVER (ORDER BY fetched_at, row_id) AS place, lower(status) AS status,
        total_claimed > 0 OR total_paid > 0 OR invoice_count > 0 OR has_invoice AS has_money
    FROM @latest_feed
), one AS (
    SELECT job_id, 1 AS tier, place FROM jobs WHERE regexp_matches(status, 'invoiced|paid|completed')
    QUALIFY row_number() OVER (ORDER BY place) <= 20
), two AS (
    SELECT * FROM one UNION ALL
    SELECT job_id, 2, place FROM jobs ANTI JOIN one USING (job_id) WHERE has_money
    QUALIFY row_number() OVER (ORDER BY place) <= 40 - (SELECT count(*) FROM one)
), three AS (
    SELECT * FROM two UNION ALL
    SELECT job_id, 3, place FROM jobs ANTI JOIN two USING (job_id) WHERE contains(status, 'won')
    QUALIFY row_number() OVER (ORDER BY place) <= 60 - (SELECT count(*) FROM two)
), four AS (
    SELECT * FROM three UNION ALL
    SELECT job_id, 4, place FROM jobs ANTI JOIN three USING (job_id)
    QUALIFY row_number() OVER (ORDER BY place) <= 20 - (SELECT count(*) FROM three)
)
SELECT job_id, tier, (row_number() OVER (ORDER BY tier, place))::INT AS slot FROM four
