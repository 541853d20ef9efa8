WITH cuts AS (
    SELECT * FROM walked_fills WHERE ledger_date < '2024-01-01'
    QUALIFY fill_id = max(fill_id) OVER (PARTITION BY account_id, pair)
), so_far AS (
    SELECT account_id, pair, cuts.open_side, arg_min(fill.ledger_date, fill.fill_id) AS start_ts,
           cuts.exposure,
           abs(CASE WHEN cuts.open_side = 'Buy' THEN max(fill.exposure) ELSE min(fill.exposure) END)
               AS principal_so_far
    FROM cuts JOIN walked_fills AS fill USING (account_id, pair, block_no)
    WHERE fill.fill_id <= cuts.fill_id AND cuts.running_sum <> 0
    GROUP BY account_id, pair, cuts.open_side, cuts.exposure
)
SELECT account_id, pair, fill_id AS last_fill_id, ledger_date AS last_fill_at, net_position,
       block_no + CAST(running_sum = 0 AS BIGINT) AS closed_blocks,
       so_far.open_side, start_ts, so_far.exposure, principal_so_far
FROM cuts LEFT JOIN so_far USING (account_id, pair)
