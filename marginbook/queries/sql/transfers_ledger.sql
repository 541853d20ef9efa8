SELECT account_id, transfer_id, date_trunc('minute', read_time(created_at)) AS ledger_date,
       debit_asset AS currency, credit_asset, credit_amount, transaction_hash AS tx_hash, status,
       confirmed_at, from_address, to_address,
       CASE WHEN transfer_type = 'FAST_WITHDRAWAL' THEN -debit_amount
            ELSE debit_amount END AS amount
FROM transfers
