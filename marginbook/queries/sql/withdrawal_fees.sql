SELECT account_id, transfer_id, date_trunc('minute', read_time(created_at)) AS ledger_date,
       debit_asset AS currency, credit_amount - debit_amount AS fee_amount,
       transaction_hash AS tx_hash
FROM transfers
WHERE upper(transfer_type) IN ('FAST_WITHDRAWAL', 'WITHDRAWAL') AND debit_asset = credit_asset
  AND debit_amount > credit_amount
