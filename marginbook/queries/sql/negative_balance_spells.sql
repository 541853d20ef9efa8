WITH balances AS (
    SELECT DISTINCT account_id, currency, moved_at,
           sum(amount) OVER (PARTITION BY account_id, currency ORDER BY moved_at) AS balance
    FROM ledger_movements
), placed AS (
    SELECT *, row_number() OVER by_time AS place, lead(moved_at) OVER by_time AS next_at
    FROM balances WINDOW by_time AS (PARTITION BY account_id, currency ORDER BY moved_at)
), overdrawn AS (
    SELECT *,
           place - row_number() OVER (PARTITION BY account_id, currency ORDER BY moved_at) AS spell
    FROM placed WHERE balance < -0.00000001
)
SELECT account_id, currency, min(moved_at) AS started_at,
       last(next_at ORDER BY moved_at) AS recovered_at,
       min(balance) AS lowest_balance, first(moved_at ORDER BY balance, moved_at) AS lowest_at
FROM overdrawn GROUP BY account_id, currency, spell
