SELECT change_day, count(*) AS row_count FROM @archived_feed GROUP BY change_day
