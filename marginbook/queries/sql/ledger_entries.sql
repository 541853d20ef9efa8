SELECT account_id, 'Transfers' AS dataset, ledger_date, amount,
       CAST(transfer_id AS VARCHAR) AS details
FROM transfers_ledger
UNION ALL
SELECT account_id, 'Deposit_Swaps', read_time(swap_date), received_amount,
       CAST(transfer_id AS VARCHAR)
FROM deposit_swaps
UNION ALL
SELECT account_id, 'Funding', ledger_date, CAST(amount AS DECIMAL(38, 18)), label FROM funding_daily
UNION ALL
SELECT account_id, 'Trades', ledger_date, CAST(amount AS DECIMAL(38, 18)), CAST(fill_id AS VARCHAR)
FROM trades_ledger
UNION ALL
SELECT account_id, CASE WHEN open_side = 'Buy' THEN 'USDC_Loans' ELSE 'Crypto_Loans' END,
       ledger_date, received_amount,
       CAST((received_currency, sent_amount, sent_currency, label) AS VARCHAR)
FROM loan_legs
