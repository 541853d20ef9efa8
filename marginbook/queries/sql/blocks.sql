SELECT account_id, pair, block_no, open_side, min(fill_id) AS first_fill_id,
       max(fill_id) AS last_fill_id, count(*) AS fill_count,
       arg_min(ledger_date, fill_id) AS start_ts, arg_max(ledger_date, fill_id) AS end_ts,
       arg_max(running_sum, fill_id) AS end_position, arg_max(running_sum, fill_id) <> 0 AS is_open,
       CASE WHEN open_side = 'Buy' THEN 'USDC' ELSE base_asset(pair) END AS currency,
       CASE WHEN open_side = 'Buy' THEN max(exposure) ELSE abs(min(exposure)) END AS principal,
       coalesce(sum(total) FILTER (side = 'Buy'), 0) AS cost,
       coalesce(-sum(total) FILTER (side = 'Sell'), 0) AS proceeds, coalesce(sum(fee), 0) AS fees
FROM walked_fills
GROUP BY account_id, pair, block_no, open_side
