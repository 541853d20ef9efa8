SELECT *, sum(net_change) OVER (PARTITION BY account_id, currency
                                ORDER BY balance_day) AS closing_balance
FROM (SELECT account_id, currency, CAST(moved_at AS DATE) AS balance_day,
             count(*) AS movement_count,
             sum(amount) AS net_change
      FROM ledger_movements GROUP BY ALL)
