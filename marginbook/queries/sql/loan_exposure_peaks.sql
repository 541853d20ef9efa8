WITH spans AS (
    SELECT *, start_ts - INTERVAL 1 MINUTE AS loan_at, end_ts + INTERVAL 1 MINUTE AS repaid_at
    FROM blocks WHERE repaid_at > loan_at
), moments AS (
    SELECT account_id, currency, loan_at AS moment, count(*) AS begun FROM spans GROUP BY ALL
), levels AS (
    SELECT account_id, currency, moment, begun, sum(principal) AS owed, count(*) AS running
    FROM moments JOIN spans USING (account_id, currency)
    WHERE loan_at <= moment AND moment < repaid_at GROUP BY ALL
)
SELECT account_id, currency, CAST(sum(begun) AS BIGINT) AS loan_count, max(owed) AS peak_principal,
       first(moment ORDER BY owed DESC, moment) AS peak_at, max(running) AS most_loans
FROM levels GROUP BY ALL
