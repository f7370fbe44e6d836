WITH ids AS (
    SELECT job_id, row_number() OVER (ORDER BY job_id) - 1 AS job_index, count(*) OVER () AS total_ids
    FROM (SELECT DISTINCT job_id FROM @board_mentions)
), jobs AS (
    SELECT ids.*, number AS job_number, status AS job_status
    FROM ids LEFT JOIN @latest_documents USING (job_id) WHERE job_index < 100
)
SELECT * EXCLUDE (record_id, previous_status) FROM @with_job_outcome(jobs)
