SELECT * FROM @feed_rows WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, row_id DESC) = 1
