SELECT * FROM funding_days
