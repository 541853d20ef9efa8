WITH warned AS (
    SELECT transfer_id, 'unsigned_outflow' AS warning FROM transfers
    WHERE upper(transfer_type) IN ('WITHDRAWAL', 'TRANSFER_OUT', 'FAST_WITHDRAWAL')
      AND transfer_type <> 'FAST_WITHDRAWAL'
    UNION ALL
    SELECT transfer_id, 'not_confirmed' FROM transfers
    WHERE status IS NULL OR upper(status) <> 'CONFIRMED'
    UNION ALL
    SELECT transfer_id, 'repeated_hash' FROM transfers WHERE transaction_hash <> ''
    QUALIFY transfer_id > min(transfer_id) OVER (PARTITION BY account_id, lower(transaction_hash))
    UNION ALL
    SELECT transfer_id, 'false_swap' FROM transfers SEMI JOIN deposit_swaps USING (transfer_id)
    WHERE debit_asset IS NULL OR upper(debit_asset) = 'USDC'
       OR transfer_type IS NULL OR upper(transfer_type) <> 'DEPOSIT'
)
SELECT account_id, transfer_id, warning, ledger_date, currency, amount
FROM warned JOIN transfers_ledger USING (transfer_id)
