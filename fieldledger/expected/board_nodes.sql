SELECT r.row_id, r.fetched_at, r.team_id, r.doc ->> 'result' AS result, n.fullkey, n.key, n.type, n.value,
    CASE WHEN n.type IN ('BIGINT', 'UBIGINT') THEN try_cast(n.value::VARCHAR AS BIGINT) END AS id
FROM (SELECT * FROM @json_responses WHERE endpoint = 'status_board' AND doc IS NOT NULL) r, json_tree(r.doc) n
