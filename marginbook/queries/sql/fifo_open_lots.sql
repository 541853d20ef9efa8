WITH matched AS (
    SELECT fill_id, sum(quantity) AS used
    FROM (SELECT unnest([buy_fill_id, sell_fill_id]) AS fill_id, quantity FROM fifo_realized_gains)
    GROUP BY ALL
)
SELECT account_id, pair, fill_id, side = 'Sell' AS is_short, ledger_date AS opened_at,
       fill_size - coalesce(used, 0) AS quantity, price,
       CAST(CAST(quantity AS DECIMAL(20, 10)) * price AS DECIMAL(38, 18)) AS basis
FROM usable_fills LEFT JOIN matched USING (fill_id)
WHERE quantity > 0
