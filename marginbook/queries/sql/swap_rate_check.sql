WITH swaps AS (
    SELECT account_id, transfer_id, read_time(swap_date) AS swapped_at, sent_currency,
           CAST(received_amount AS DOUBLE) / CAST(sent_amount AS DOUBLE) AS implied_price
    FROM deposit_swaps
    WHERE swapped_at IS NOT NULL AND sent_currency IS NOT NULL AND received_currency = 'USDC'
      AND sent_amount > 0 AND received_amount > 0
), prices AS (
    SELECT market, filled_at AS priced_at, arg_max(price, fill_id) AS market_price
    FROM usable_fills GROUP BY ALL
)
SELECT swaps.*, market_price, priced_at, implied_price / CAST(market_price AS DOUBLE) AS price_ratio
FROM swaps ASOF LEFT JOIN prices ON sent_currency || '-USD' = market AND swapped_at >= priced_at
