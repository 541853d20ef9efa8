SELECT * EXCLUDE (is_current) REPLACE (read_time(created_at) AS created_at) FROM trade_records
