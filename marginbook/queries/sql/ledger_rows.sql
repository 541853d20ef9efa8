SELECT account_id, 'Transfers' AS dataset, 'ALL' AS pair, ledger_date, amount FROM transfers_ledger
UNION ALL
SELECT account_id, 'Deposit_Swaps', 'ALL', read_time(swap_date), received_amount FROM deposit_swaps
UNION ALL
SELECT account_id, 'Funding', 'ALL', ledger_date, CAST(amount AS DECIMAL(38, 18)) FROM funding_daily
UNION ALL
SELECT account_id, 'Trades', 'ALL', ledger_date, CAST(amount AS DECIMAL(38, 18)) FROM trades_ledger
UNION ALL
SELECT account_id, CASE WHEN open_side = 'Buy' THEN 'USDC_Loans' ELSE 'Crypto_Loans' END, 'ALL',
       ledger_date, received_amount
FROM loan_legs
UNION ALL
SELECT account_id, open_side || '_Side_Data', pair, ledger_date, received_amount FROM loan_legs
