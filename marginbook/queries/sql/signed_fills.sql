SELECT account_id, fill_id, filled_at, date_trunc('minute', filled_at) AS ledger_date, market,
       market || 'C' AS pair, tidy_side AS side, fill_size,
       CASE WHEN tidy_side = 'Sell' THEN -fill_size ELSE fill_size END AS amount, price,
       CAST(amount * price AS DECIMAL(38, 18)) AS total, fee, -abs(fee) AS fee_amount,
       'USDC' AS fee_currency, is_usable
FROM (SELECT DISTINCT *, read_time(created_at) AS filled_at,
             upper(left(side, 1)) || lower(substr(side, 2)) AS tidy_side,
             filled_at IS NOT NULL AND market IS NOT NULL AND lower(side) IN ('buy', 'sell')
                 AND fill_size > 0 AND price > 0 AS is_usable
      FROM fills)
