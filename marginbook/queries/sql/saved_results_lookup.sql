SELECT file_id, source_row, data_type, account_id, pair, read_time(dated) AS ledger_date,
       CASE WHEN read_number(block, 38, 18) % 1 = 0
            THEN TRY_CAST(read_number(block, 38, 18) AS BIGINT) END AS block_no,
       side,
       read_number(amount, 38, 18) AS amount,
       read_number(price, 38, 18) AS price,
       read_number(total, 38, 18) AS total,
       read_number(fee_amount, 38, 18) AS fee_amount,
       fee_currency,
       read_number(running_sum, 38, 18) AS running_sum,
       read_number(received_amount, 38, 18) AS received_amount,
       received_currency,
       read_number(sent_amount, 38, 18) AS sent_amount,
       sent_currency, label
FROM (SELECT file_id, source_row, account_id, left(file_name, length(file_name) - 4) AS pair,
             CASE folder WHEN 'Trade_Data' THEN 'trade' WHEN 'Buy_Side_Data' THEN 'buy_side'
                         WHEN 'Sell_Side_Data' THEN 'sell_side' END AS data_type,
             CASE WHEN 'Date' IN header THEN named('Date') ELSE named('Ledger Date') END AS dated,
             named('Block') AS block, named('Side') AS side, named('Amount') AS amount,
             named('Price') AS price, named('Total') AS total, named('Fee Amount') AS fee_amount,
             named('Fee Currency') AS fee_currency, named('Running Sum') AS running_sum,
             named('Received Amount') AS received_amount, named('Sent Amount') AS sent_amount,
             named('Received Currency') AS received_currency,
             named('Sent Currency') AS sent_currency, named('Label') AS label
      FROM handed_in_records WHERE suffix(file_name, '.csv'))
WHERE data_type = 'buy_side' OR (data_type = 'trade' AND pair = 'ZORV-USDC')
   OR (data_type = 'sell_side' AND pair = 'KELM-USDC')
