SELECT * FROM trades_ledger WHERE ledger_date IS NULL OR year(ledger_date) = 2023
