WITH calendar AS (
    SELECT currency, DATE '2023-01-01' + CAST(unnest(range(365)) AS INTEGER) AS report_day
    FROM (SELECT DISTINCT currency FROM blocks)
), outstanding AS (
    SELECT * FROM calendar JOIN blocks USING (currency)
    WHERE CAST(start_ts AS DATE) <= report_day AND (is_open OR CAST(end_ts AS DATE) > report_day)
)
SELECT currency, report_day, count(principal) AS loan_count,
       count(DISTINCT account_id) AS account_count,
       coalesce(sum(principal), 0) AS principal_sum
FROM calendar LEFT JOIN outstanding USING (currency, report_day)
GROUP BY ALL
