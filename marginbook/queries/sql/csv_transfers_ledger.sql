SELECT file_id, source_row, ledger.* EXCLUDE (transfer_id),
       list_aggregate(list_transform(header, lambda name, place:
           CASE WHEN name IN ('createdAt', 'type', 'debitAsset', 'creditAsset', 'debitAmount',
                              'creditAmount', 'transactionHash', 'status', 'confirmedAt',
                              'fromAddress', 'toAddress')
                     AND place = list_position(header, name) THEN NULL
                ELSE concat(name, '=', fields[place]) END), 'string_agg', '|') AS extras
FROM uploaded_transfers_ledger AS ledger JOIN uploaded_transfers USING (account_id, transfer_id)
