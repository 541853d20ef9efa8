WITH changes AS (
    SELECT account_id, pair, CAST(filled_at AS DATE) AS trade_day, sum(amount) AS change,
           count(*) AS traded
    FROM usable_fills GROUP BY ALL
), calendar AS (
    SELECT *, DATE '2023-01-01' + CAST(unnest(range(365)) AS INTEGER) AS report_day
    FROM (SELECT DISTINCT account_id, pair FROM changes)
), held AS (
    SELECT account_id, pair, report_day, sum(change) AS exact,
           coalesce(max(traded) FILTER (trade_day = report_day), 0) AS fill_count
    FROM calendar JOIN changes USING (account_id, pair) WHERE trade_day <= report_day GROUP BY ALL
)
SELECT account_id, pair, report_day, half_even(exact, 8) AS net_position, fill_count
FROM held WHERE net_position <> 0
