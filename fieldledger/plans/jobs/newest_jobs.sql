WITH jobs AS @latest_feed
SELECT 'created' AS basis,
    (row_number() OVER (ORDER BY coalesce(@instant(created_at), TIMESTAMP '1970-01-01') DESC, job_id))::INT AS rank,
    job_id, number AS job_number
FROM jobs QUALIFY rank <= 20
UNION ALL
SELECT 'number',
    (row_number() OVER (
        ORDER BY coalesce(try_cast(regexp_extract(number, '^(NW-)?([0-9]{1,18})$', 2) AS BIGINT), 0) DESC, job_id
    ))::INT AS rank,
    job_id, number
FROM jobs QUALIFY rank <= 20
