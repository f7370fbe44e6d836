SELECT * FROM @feed_rows WHERE number <> ''
QUALIFY row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, row_id DESC) = 1
