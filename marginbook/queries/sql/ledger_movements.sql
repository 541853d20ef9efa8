WITH swaps AS (
    SELECT *, date_trunc('minute', read_time(swap_date)) AS ledger_date FROM deposit_swaps
), entries (account_id, kind, source_id, moved_at, currency, amount) AS (
    SELECT account_id, 'transfer', transfer_id, ledger_date, currency, amount FROM transfers_ledger
    UNION ALL
    SELECT account_id, 'swap_out', transfer_id, ledger_date, sent_currency, -sent_amount FROM swaps
    UNION ALL
    SELECT account_id, 'swap_in', transfer_id, ledger_date, received_currency, received_amount
    FROM swaps
    UNION ALL
    SELECT account_id, 'funding', 0, ledger_date, 'USDC', CAST(amount AS DECIMAL(38, 18))
    FROM funding_daily
    UNION ALL
    SELECT account_id, 'trade_base', fill_id, ledger_date, base_asset(pair),
           CAST(amount AS DECIMAL(38, 18))
    FROM usable_fills
    UNION ALL
    SELECT account_id, 'trade_quote', fill_id, ledger_date, 'USDC', -total FROM usable_fills
    UNION ALL
    SELECT account_id, 'trade_fee', fill_id, ledger_date, 'USDC', fee_amount FROM usable_fills
    UNION ALL
    SELECT account_id, 'loan', first_fill_id, start_ts - INTERVAL 1 MINUTE, currency, principal
    FROM blocks
    UNION ALL
    SELECT account_id, 'repayment', first_fill_id, end_ts + INTERVAL 1 MINUTE, currency, -principal
    FROM blocks
)
SELECT * FROM entries WHERE moved_at IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
