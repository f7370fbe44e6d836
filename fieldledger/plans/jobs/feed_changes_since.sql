SELECT * EXCLUDE (modified, created, is_changed) FROM @archived_feed WHERE is_changed
