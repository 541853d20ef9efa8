SELECT account_id, pair, block_no, currency, principal, start_ts - INTERVAL 1 MINUTE AS loan_at,
       end_ts + INTERVAL 1 MINUTE AS repaid_at,
       CASE WHEN year(loan_at) = 2023 AND year(repaid_at) <> 2023 THEN 'loan_only'
            WHEN year(loan_at) <> 2023 AND year(repaid_at) = 2023 THEN 'repayment_only'
            WHEN year(loan_at) < 2023 AND year(repaid_at) > 2023 THEN 'spans_period' END AS cut_kind
FROM blocks WHERE cut_kind IS NOT NULL
