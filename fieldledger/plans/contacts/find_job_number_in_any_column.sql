SELECT cell AS job_number, record_id, list(column_name ORDER BY column_name) AS columns_matched,
    record_id = min(record_id) OVER (PARTITION BY cell) AS is_first
FROM (UNPIVOT master_list ON COLUMNS(* EXCLUDE (record_id, last_modified)) INTO NAME column_name VALUE cell)
WHERE cell <> '' AND cell IN (SELECT internal_id FROM job_feed)
GROUP BY cell, record_id
