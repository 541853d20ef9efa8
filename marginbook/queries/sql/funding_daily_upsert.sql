SELECT account_id, ledger_date, amount, label, half_even(early, 10) AS previous_amount,
       CASE WHEN previous_amount IS NULL THEN 'inserted'
            WHEN previous_amount <> amount THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM funding_daily
LEFT JOIN (SELECT account_id, CAST(CAST(paid_at AS DATE) AS TIMESTAMP) AS ledger_date,
                  coalesce(sum(paid), 0) AS early
           FROM dated_payments WHERE in_utc(received_at) < '2024-01-01' GROUP BY ALL
          ) USING (account_id, ledger_date)
