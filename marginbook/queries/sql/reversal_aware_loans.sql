WITH marked AS (
    SELECT *, sign(running_sum) <> sign(coalesce(position_before, 0)) AS is_first,
           count(*) FILTER (is_first) OVER by_position AS stretch,
           lead(ledger_date) OVER by_position AS next_date
    FROM walked_fills WINDOW by_position AS (PARTITION BY account_id, pair ORDER BY fill_id)
), spent AS (
    SELECT *, sum(CASE WHEN is_first
                       THEN CAST(CAST(running_sum AS DECIMAL(20, 8)) * price AS DECIMAL(38, 18))
                       ELSE total END)
               OVER (PARTITION BY account_id, pair, stretch ORDER BY fill_id) AS cash,
           running_sum > 0 AS is_long
    FROM marked WHERE running_sum <> 0
)
SELECT account_id, pair, min(fill_id) AS first_fill_id,
       CASE WHEN is_long THEN 'long' ELSE 'short' END AS direction,
       arg_min(ledger_date, fill_id) AS start_ts,
       arg_max(coalesce(next_date, ledger_date), fill_id) AS end_ts,
       CASE WHEN is_long THEN 'USDC' ELSE base_asset(pair) END AS currency,
       CASE WHEN is_long THEN max(cash)
            ELSE CAST(max(abs(running_sum)) AS DECIMAL(38, 18)) END AS principal,
       bool_or(next_date IS NULL) AS is_open
FROM spent GROUP BY account_id, pair, stretch, is_long
