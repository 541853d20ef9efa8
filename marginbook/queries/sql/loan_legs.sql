SELECT open_side, account_id, pair, block_no, start_ts - INTERVAL 1 MINUTE AS ledger_date,
       principal AS received_amount, currency AS received_currency, NULL AS sent_amount,
       NULL AS sent_currency, 'Margin Loan' AS label
FROM blocks
UNION ALL
SELECT open_side, account_id, pair, block_no, end_ts + INTERVAL 1 MINUTE,
       NULL, NULL, principal, currency, 'Margin Repayment'
FROM blocks
