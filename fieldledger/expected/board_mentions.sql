SELECT row_id, fetched_at, team_id, id AS job_id FROM @board_nodes
WHERE id IS NOT NULL AND regexp_matches(fullkey, '\.job_ids\[\d+\]$')
