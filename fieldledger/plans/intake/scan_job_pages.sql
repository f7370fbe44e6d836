WITH RECURSIVE kept AS (
    SELECT crawl_id, page_no, json_extract(doc, '$.value[*]') AS jobs,
        coalesce(try_cast(doc ->> '$.paging.total_pages' AS BIGINT), 0) AS total_pages
    FROM @json_responses WHERE endpoint = 'active_jobs' AND json_type(doc, '$.value') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY fetched_at DESC, row_id DESC) = 1
), followed AS (
    SELECT * FROM kept WHERE page_no = 1 AND len(jobs) > 0
    UNION ALL
    SELECT k.* FROM followed f JOIN kept k ON k.crawl_id = f.crawl_id AND k.page_no = f.page_no + 1
    WHERE f.page_no < f.total_pages AND len(k.jobs) > 0
)
SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, pos) AS seq, page_no,
    CASE WHEN json_type(job, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(job ->> 'id' AS BIGINT) END AS job_id,
    job ->> 'internal_id' AS internal_id
FROM (SELECT *, unnest(jobs) AS job, generate_subscripts(jobs, 1) AS pos FROM followed)
