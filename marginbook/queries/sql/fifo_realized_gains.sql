WITH lined_up AS (
    SELECT *,
           sum(fill_size) OVER (PARTITION BY account_id, pair, side ORDER BY fill_id) AS units_end,
           units_end - fill_size AS units_start
    FROM usable_fills
), matched AS (
    SELECT account_id, pair, buy, sell, sell.fill_id < buy.fill_id AS is_short,
           CAST(least(buy.units_end, sell.units_end) - greatest(buy.units_start, sell.units_start)
                AS DECIMAL(20, 10)) AS shared
    FROM lined_up AS buy JOIN lined_up AS sell USING (account_id, pair)
    WHERE buy.side = 'Buy' AND sell.side = 'Sell'
      AND buy.units_start < sell.units_end AND sell.units_start < buy.units_end
)
SELECT account_id, pair, buy.fill_id AS buy_fill_id, sell.fill_id AS sell_fill_id, is_short,
       CASE WHEN is_short THEN sell.ledger_date ELSE buy.ledger_date END AS opened_at,
       CASE WHEN is_short THEN buy.ledger_date ELSE sell.ledger_date END AS closed_at,
       CAST(shared AS DECIMAL(38, 10)) AS quantity,
       CAST(shared * buy.price AS DECIMAL(38, 18)) AS cost,
       CAST(shared * sell.price AS DECIMAL(38, 18)) AS proceeds, proceeds - cost AS gain
FROM matched
