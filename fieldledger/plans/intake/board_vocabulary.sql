SELECT key AS field, value ->> '$' AS label, count(*) AS occurrences, count(DISTINCT row_id) AS documents
FROM @board_nodes WHERE key IN ('status_name', 'job_type_name') AND type = 'VARCHAR' AND label <> '' GROUP BY ALL
