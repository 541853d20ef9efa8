SELECT account_id, transfer_id, date_trunc('minute', read_time(created_at)) AS ledger_date,
       debit_asset AS currency, credit_asset, credit_amount, transaction_hash AS tx_hash, status,
       confirmed_at, from_address, to_address,
       CASE WHEN transfer_type = 'FAST_WITHDRAWAL' THEN -debit_amount
            ELSE debit_amount END AS amount,
       update_id AS last_update_id,
       count(DISTINCT update_id) OVER (PARTITION BY transfer_id) AS listing_count
FROM (SELECT * FROM transfers UNION ALL BY NAME SELECT * FROM transfer_updates)
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY update_id DESC NULLS LAST) = 1
