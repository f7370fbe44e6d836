WITH offered AS (
    SELECT 1 AS priority, 'feed' AS source, job_id, fetched_at, row_id, number, status FROM @feed_rows
    UNION ALL
    SELECT 2, 'detail', job_id, timezone('UTC', fetched_at), row_id, number, status FROM @all_documents
    UNION ALL
    SELECT 3, 'search', try_cast(job_id AS BIGINT), timezone('UTC', fetched_at), row_id,
        coalesce(nullif(public_internal_job_id, ''), internal_job_id, ''), coalesce(job_status_name, '')
    FROM job_search_hits WHERE regexp_full_match(job_id, '[0-9]+')
)
SELECT job_id, source, row_id, number AS job_number, status AS job_status,
    (count(DISTINCT source) OVER (PARTITION BY job_id))::INT AS source_count
FROM offered WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY priority, fetched_at DESC, row_id DESC) = 1
