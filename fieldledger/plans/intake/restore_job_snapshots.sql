WITH snapshots AS (
    SELECT *, if(json_type(doc, '$.value.jobCard.job') = 'OBJECT', json_extract(doc, '$.value.jobCard.job'), doc) AS job
    FROM @json_responses WHERE endpoint = 'job_snapshot'
), newest AS (
    SELECT try_cast(job ->> 'id' AS BIGINT) AS job_id, row_id,
        coalesce(nullif(job ->> 'internal_id', ''), try_cast(job ->> 'internal_job_id' AS BIGINT)::VARCHAR, '')
            AS job_number,
        CASE WHEN json_type(job, '$.site_address') = 'OBJECT' THEN json_transform(json_extract(job, '$.site_address'), '{
            "address_1": "VARCHAR", "address_2": "VARCHAR", "address_suburb": "VARCHAR", "address_city": "VARCHAR",
            "address_region": "VARCHAR", "address_country": "VARCHAR", "address_postcode": "VARCHAR"
        }') END AS site,
        if(json_type(job, '$.site_address') = 'VARCHAR', job ->> 'site_address', '') AS line
    FROM snapshots WHERE json_type(job, '$.id') IN ('BIGINT', 'UBIGINT') AND job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT job_id, row_id, job_number,
    CASE WHEN site IS NOT NULL THEN 'object' WHEN line <> '' THEN 'text' ELSE 'none' END AS form,
    if(site IS NOT NULL, @long_line(site), line) AS site_address,
    coalesce(site.address_suburb, trim(regexp_extract(line, '^[^,]*,([^,]*),', 1), ' ')) AS suburb,
    coalesce(site.address_city, regexp_extract(line, '^[^,]*,[^,]*, *([^, ]*)', 1)) AS city
FROM newest
