SELECT * FROM ${latest_rows} WHERE is_deleted = 0
