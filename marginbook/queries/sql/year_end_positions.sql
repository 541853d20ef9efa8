WITH taken AS (
    SELECT * FROM usable_fills WHERE filled_at < '2024-01-01'
), held AS (
    SELECT account_id, pair, sum(amount) AS exact, max(ledger_date) AS last_fill_at
    FROM taken GROUP BY ALL
), marks AS (
    SELECT pair, last(price ORDER BY filled_at, fill_id) AS mark_price FROM taken GROUP BY ALL
)
SELECT account_id, pair, half_even(exact, 8) AS net_position, last_fill_at, mark_price,
       CAST(net_position * mark_price AS DECIMAL(38, 18)) AS market_value
FROM held JOIN marks USING (pair) WHERE net_position <> 0
