SELECT * FROM trades_ledger
