SELECT account_id, transfer_id, created_at AS swap_date, debit_amount AS sent_amount,
       debit_asset AS sent_currency, credit_amount AS received_amount,
       credit_asset AS received_currency, transaction_hash AS tx_hash,
       CAST(NULL AS DECIMAL(38, 18)) AS fee_amount, 'USDC' AS fee_currency, 'Swap' AS label,
       'Auto Deposit' AS description
FROM transfers
WHERE debit_asset IS DISTINCT FROM 'USDC'
