SELECT account_id, ledger_date, half_even(exact, 10) AS amount,
       CASE WHEN amount < 0 THEN 'Margin Fee' ELSE 'Lending Interest' END AS label,
       'USDC' AS currency, 'Funding' AS description, payment_count
FROM (SELECT account_id, CAST(CAST(paid_at AS DATE) AS TIMESTAMP) AS ledger_date,
             coalesce(sum(paid), 0) AS exact, count(*) AS payment_count
      FROM dated_payments GROUP BY ALL)
