WITH summed AS (
    SELECT *, sum(amount) OVER (PARTITION BY account_id, pair ORDER BY fill_id) AS net_position
    FROM usable_fills
), rounded AS (
    SELECT *, half_even(net_position, 8) AS running_sum FROM summed
), numbered AS (
    SELECT *, count(*) FILTER (running_sum = 0) OVER (
               by_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS block_no,
           lag(running_sum) OVER by_position AS position_before
    FROM rounded
    WINDOW by_position AS (PARTITION BY account_id, pair ORDER BY fill_id)
)
SELECT *, first_value(side) OVER by_block AS open_side,
       CASE WHEN first_value(side) OVER by_block = 'Buy' THEN sum(total) OVER by_block
            ELSE CAST(sum(amount) OVER by_block AS DECIMAL(38, 18)) END AS exposure
FROM numbered
WINDOW by_block AS (PARTITION BY account_id, pair, block_no ORDER BY fill_id)
