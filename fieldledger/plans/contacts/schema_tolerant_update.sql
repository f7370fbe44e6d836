WITH actions AS (
    SELECT column_name, CASE
        WHEN column_name IN ('record_id', 'job_number') THEN 'key'
        WHEN m.column_type IS NULL THEN 'dropped'
        WHEN j.column_type IS NULL THEN 'kept'
        ELSE 'written'
    END AS action
    FROM (DESCRIBE target_jobs) j FULL JOIN (DESCRIBE master_list) m USING (column_name)
), pairs AS (
    SELECT to_json(m) AS old_row, to_json(j) AS new_row FROM master_list m JOIN @stored_jobs j USING (job_number)
)
SELECT column_name, action, (
    SELECT count(*) FROM pairs
    WHERE action = 'written' AND (old_row ->> column_name) IS DISTINCT FROM (new_row ->> column_name)
) AS cells_changed
FROM actions
