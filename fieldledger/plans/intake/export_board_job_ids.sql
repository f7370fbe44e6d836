SELECT job_id, count(*) AS mentions, count(DISTINCT row_id) AS documents, max(fetched_at) AS last_seen
FROM @board_mentions GROUP BY job_id
