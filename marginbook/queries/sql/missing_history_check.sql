WITH levels AS (
    SELECT account_id, pair, running_sum AS resting_position, count(*) AS rest_count,
           min(fill_id) AS first_rest_fill_id
    FROM walked_fills GROUP BY ALL
), totals AS (
    SELECT account_id, pair, count(*) FILTER (running_sum = 0) AS flat_count, count(*) AS fill_count
    FROM walked_fills GROUP BY ALL
)
SELECT account_id, pair, resting_position, rest_count, flat_count, fill_count, first_rest_fill_id
FROM levels JOIN totals USING (account_id, pair)
QUALIFY resting_position <> 0 AND rest_count >= 3 AND row_number() OVER (
    PARTITION BY account_id, pair
    ORDER BY rest_count DESC, abs(resting_position), resting_position DESC) = 1
