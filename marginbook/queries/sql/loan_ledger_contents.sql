SELECT account_id, CASE WHEN open_side = 'Buy' THEN 'USDC_Loans' ELSE 'Crypto_Loans' END AS dataset,
       list((ledger_date, received_amount, received_currency, sent_amount, sent_currency, label)
            ORDER BY ledger_date, pair, block_no, label) AS entries
FROM loan_legs
GROUP BY ALL
