SELECT open_side || '_Side_Data' AS dataset,
       row_number() OVER (PARTITION BY open_side, account_id, pair
                          ORDER BY ledger_date, block_no, label) - 1 AS row_no,
       * EXCLUDE (open_side)
FROM loan_legs
