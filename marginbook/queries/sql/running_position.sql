SELECT account_id, pair, fill_id, ledger_date, amount, running_sum, block_no FROM walked_fills
