SELECT * REPLACE (read_number(debit_amount, 38, 18) AS debit_amount,
                  read_number(credit_amount, 38, 18) AS credit_amount)
FROM (SELECT file_id, source_row, header, fields, account_id, -source_row AS transfer_id,
             named('createdAt') AS created_at, named('type') AS transfer_type,
             named('debitAsset') AS debit_asset, named('creditAsset') AS credit_asset,
             named('debitAmount') AS debit_amount, named('creditAmount') AS credit_amount,
             named('transactionHash') AS transaction_hash, named('status') AS status,
             named('confirmedAt') AS confirmed_at, named('fromAddress') AS from_address,
             named('toAddress') AS to_address
      FROM upload_records WHERE file_name = 'Transfers.csv' AND is_current)
