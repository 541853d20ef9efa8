WITH payments AS (
    SELECT account_id, market || 'C' AS pair, paid_at, paid FROM dated_payments
    WHERE market IS NOT NULL
), marks AS (
    SELECT account_id, pair, filled_at,
           arg_max(CASE WHEN running_sum = 0 THEN -1 ELSE block_no END, fill_id) AS open_block
    FROM walked_fills GROUP BY ALL
)
SELECT payments.account_id, payments.pair, coalesce(open_block, -1) AS block_no,
       count(*) AS payment_count, coalesce(sum(paid), 0) AS funding_sum
FROM payments ASOF LEFT JOIN marks
  ON payments.account_id = marks.account_id AND payments.pair = marks.pair AND paid_at >= filled_at
GROUP BY ALL
