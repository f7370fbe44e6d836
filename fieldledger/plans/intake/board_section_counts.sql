WITH current_boards AS (
    SELECT row_id FROM @json_responses WHERE endpoint = 'status_board' AND (doc ->> 'result') = 'success'
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT stage, section, list_count(flatten(list(ids))) AS id_count,
    len(list_distinct(flatten(list(ids)))) AS distinct_jobs, count(*) AS teams
FROM @board_sections SEMI JOIN current_boards USING (row_id) GROUP BY stage, section
