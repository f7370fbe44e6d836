SELECT row_id, fetched_at, team_id, pos, job,
    coalesce(nullif(job ->> 'internal_id', ''), job ->> 'internal_job_id', '') AS number,
    coalesce(nullif(job ->> 'job_status', ''), job ->> 'status_name', '') AS status,
    CASE WHEN json_type(job, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(job ->> 'id' AS BIGINT) END AS job_id
FROM (
    SELECT *, unnest(jobs) AS job, generate_subscripts(jobs, 1) AS pos
    FROM (SELECT *, json_extract(doc, '$.value[*]') AS jobs FROM @json_responses WHERE endpoint = 'active_jobs')
)
WHERE json_type(job) = 'OBJECT'
