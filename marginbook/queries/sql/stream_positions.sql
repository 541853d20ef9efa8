SELECT account_id, pair, fill_count, half_even(exact, 8) AS net_position,
       net_position <> 0 AS is_open,
       net_total, last_fill_id, last_price, last_fill_at
FROM (SELECT account_id, pair, count(*) AS fill_count, sum(amount) AS exact,
             sum(total) AS net_total,
             max(fill_id) AS last_fill_id, arg_max(price, fill_id) AS last_price,
             arg_max(ledger_date, fill_id) AS last_fill_at
      FROM usable_fills GROUP BY ALL)
