WITH snapshots AS (
    SELECT *, if(json_type(doc, '$.value.jobCard.job') = 'OBJECT', 'wrapped', 'bare') AS source,
        if(source = 'wrapped', json_extract(doc, '$.value.jobCard.job'), doc) AS job
    FROM @json_responses WHERE endpoint = 'job_snapshot'
), offered AS (
    SELECT job_id, 'fresh' AS source, number, status, timezone('UTC', fetched_at) AS fetched_at, row_id,
        CASE WHEN job.site_address IS NOT NULL THEN 'object' WHEN job.site_address_text IS NOT NULL THEN 'text' END
            AS form
    FROM @all_documents
    UNION ALL
    SELECT try_cast(job ->> 'id' AS BIGINT), source,
        coalesce(nullif(job ->> 'internal_id', ''), job ->> 'internal_job_id'),
        coalesce(nullif(job ->> 'job_status', ''), job ->> 'status_name'), fetched_at, row_id,
        CASE json_type(job, '$.site_address') WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'text' END
    FROM snapshots WHERE json_type(job, '$.id') IN ('BIGINT', 'UBIGINT')
)
SELECT job_id, source, coalesce(nullif(number, ''), job_id::VARCHAR) AS job_number,
    coalesce(nullif(status, ''), 'Unknown') AS job_status, coalesce(form, 'none') AS address_form
FROM offered WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY source = 'fresh' DESC, fetched_at DESC, row_id DESC) = 1
