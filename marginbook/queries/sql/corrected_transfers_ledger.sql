SELECT ledger.* REPLACE (
    CASE WHEN upper(transfer_type) IN ('FAST_WITHDRAWAL', 'WITHDRAWAL', 'TRANSFER_OUT')
         THEN -debit_amount ELSE debit_amount END AS amount)
FROM transfers_ledger AS ledger JOIN transfers USING (account_id, transfer_id)
WHERE upper(ledger.status) = 'CONFIRMED'
QUALIFY coalesce(tx_hash, '') = ''
     OR transfer_id = min(transfer_id) OVER (PARTITION BY account_id, lower(tx_hash))
