SELECT request_id, account_id, currency,
       coalesce(sum(amount) FILTER (moved_at < start_date), 0) AS opening_balance,
       coalesce(sum(amount) FILTER (moved_at >= start_date AND amount > 0), 0) AS inflow,
       coalesce(-sum(amount) FILTER (moved_at >= start_date AND amount < 0), 0) AS outflow,
       sum(amount) AS closing_balance, count(*) FILTER (moved_at >= start_date) AS movement_count
FROM slice_requests JOIN ledger_movements USING (account_id)
WHERE start_date <= end_date AND CAST(moved_at AS DATE) <= end_date
GROUP BY ALL
