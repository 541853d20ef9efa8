SELECT *, CAST(total AS DOUBLE) / CAST(amount AS DOUBLE) AS average_price
FROM (SELECT account_id, pair, side, CAST(filled_at AS DATE) AS trade_day,
             min(ledger_date) AS ledger_date,
             count(*) AS fill_count, sum(amount) AS amount, sum(total) AS total,
             coalesce(sum(fee_amount), 0) AS fee_amount
      FROM usable_fills GROUP BY ALL)
