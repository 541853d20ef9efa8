SELECT CASE WHEN open_side = 'Buy' THEN 'USDC_Loans' ELSE 'Crypto_Loans' END AS dataset,
       * EXCLUDE (open_side)
FROM uploaded_loan_legs
