SELECT pair, CAST(filled_at AS DATE) AS trade_day,
       first(price ORDER BY filled_at, fill_id) AS first_price,
       last(price ORDER BY filled_at, fill_id) AS last_price, min(price) AS low_price,
       max(price) AS high_price, sum(fill_size) AS volume, sum(abs(total)) AS notional,
       CAST(notional AS DOUBLE) / CAST(volume AS DOUBLE) AS average_price, count(*) AS fill_count
FROM usable_fills GROUP BY pair, trade_day
