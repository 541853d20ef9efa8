SELECT * EXCLUDE (payment_count) FROM funding_days
