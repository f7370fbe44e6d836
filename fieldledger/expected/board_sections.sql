-- The active sections of successful boards that have a list of job ids.
SELECT row_id, fetched_at, stage, section,
    [
        try_cast(id::VARCHAR AS BIGINT)
        FOR id IN json_extract(body, '$.params.job_ids[*]') IF json_type(id) IN ('BIGINT', 'UBIGINT')
    ] AS ids
FROM (
    SELECT r.row_id, r.fetched_at, g.key AS stage, s.key AS section, s.value AS body
    FROM (SELECT * FROM @json_responses WHERE endpoint = 'status_board' AND (doc ->> 'result') = 'success') r,
        json_each(r.doc, '$.value.active') g, json_each(g.value, '$.sections') s
    WHERE json_type(r.doc, '$.value.active') = 'OBJECT' AND json_type(g.value, '$.sections') = 'OBJECT'
)
WHERE json_type(body, '$.params.job_ids') = 'ARRAY'
