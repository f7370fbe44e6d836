WITH jobs AS (
    SELECT if(starts_with(number, 'NW-'), number, 'NW-' || number) AS job_number, date_last_modified
    FROM @feed_rows WHERE number <> ''
    QUALIFY row_number() OVER (PARTITION BY job_number ORDER BY fetched_at DESC, row_id DESC) = 1
), offers AS (
    SELECT DISTINCT 'target' AS source, job_number FROM master_list
    WHERE job_number <> '' AND last_modified > TIMESTAMPTZ '2025-06-30 23:30:00+00'
    UNION ALL
    SELECT 'modified', job_number FROM jobs WHERE @instant(date_last_modified) >= TIMESTAMP '2025-06-30 23:45:00'
    UNION ALL
    SELECT 'highest', job_number FROM jobs
    QUALIFY row_number() OVER (
        ORDER BY coalesce(try_cast(regexp_extract(job_number, '^NW-([0-9]{1,18})$', 1) AS BIGINT), 0) DESC, job_number
    ) <= 20
)
SELECT source, job_number, source = CASE
    WHEN EXISTS (SELECT 1 FROM offers WHERE source = 'target') THEN 'target'
    WHEN (SELECT count(nullif(date_last_modified, '')) * 10 < count(*) FROM jobs) THEN 'highest'
    ELSE 'modified'
END AS chosen
FROM offers
