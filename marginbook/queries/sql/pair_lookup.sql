SELECT 'trade' AS data_type, account_id, pair, row_no, block_no, ledger_date,
       CAST(amount AS DECIMAL(38, 18)) AS amount
FROM position_audit WHERE pair = 'ZORV-USDC'
UNION ALL
SELECT CASE WHEN dataset = 'Buy_Side_Data' THEN 'buy_side' ELSE 'sell_side' END, account_id, pair,
       row_no, block_no, ledger_date, coalesce(received_amount, -sent_amount)
FROM loan_legs_by_pair WHERE dataset = 'Buy_Side_Data' OR pair IN ('KELM-USDC', 'NONE-USDC')
