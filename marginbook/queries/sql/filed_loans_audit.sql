WITH filed AS (
    SELECT *, named('Ledger Date') AS trade_date, named('Date') AS leg_date,
           named('Amount') AS units, named('Total') AS cash,
           named('Received Amount') AS received, named('Sent Amount') AS sent
    FROM handed_in_records
    WHERE file_id IN (SELECT max(file_id) FROM ledger_files WHERE folder = 'Output'
                      GROUP BY account_id, file_name)
), trades AS (
    SELECT account_id, -source_row AS place, read_time(trade_date) AS traded_at,
           named('Pair') AS pair, named('Side') AS side,
           read_number(units, 38, 18) AS amount, read_number(cash, 38, 18) AS total
    FROM filed WHERE file_name = 'Trades.csv'
), summed AS (
    SELECT *, sum(amount) OVER (PARTITION BY account_id, pair ORDER BY place) AS held FROM trades
    WHERE traded_at IS NOT NULL AND pair IS NOT NULL AND amount IS NOT NULL AND total IS NOT NULL
      AND side IN ('Buy', 'Sell')
), numbered AS (
    SELECT *, count(*) FILTER (half_even(held, 8) = 0) OVER (
               PARTITION BY account_id, pair ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS block_no
    FROM summed
), implied AS (
    SELECT account_id, arg_min(side, place) = 'Buy' AS is_long,
           CASE WHEN is_long THEN 'USDC_Loans' ELSE 'Crypto_Loans' END AS dataset,
           arg_min(traded_at, place) - INTERVAL 1 MINUTE AS lent_at,
           arg_max(traded_at, place) + INTERVAL 1 MINUTE AS repaid_at,
           CASE WHEN is_long THEN max(spent) ELSE abs(min(bought)) END AS principal,
           CASE WHEN is_long THEN 'USDC' ELSE base_asset(pair) END AS currency
    FROM (SELECT *, sum(total) OVER in_block AS spent, sum(amount) OVER in_block AS bought
          FROM numbered WINDOW in_block AS (PARTITION BY account_id, pair, block_no ORDER BY place))
    GROUP BY account_id, pair, block_no
), legs (account_id, dataset, ledger_date, received, received_currency, sent, sent_currency, label,
         is_filed) AS (
    SELECT account_id, dataset, lent_at, principal, currency, NULL, NULL, 'Margin Loan', false
    FROM implied
    UNION ALL
    SELECT account_id, dataset, repaid_at, NULL, NULL, principal, currency, 'Margin Repayment', false
    FROM implied
    UNION ALL
    SELECT account_id, file_name[:-5], read_time(leg_date), read_number(received, 38, 18),
           named('Received Currency'), read_number(sent, 38, 18), named('Sent Currency'),
           named('Label'), true
    FROM filed WHERE file_name IN ('USDC_Loans.csv', 'Crypto_Loans.csv')
)
SELECT account_id, dataset, ledger_date, half_even(received, 8) AS received_amount,
       received_currency, half_even(sent, 8) AS sent_amount, sent_currency, label,
       count(*) FILTER (NOT is_filed) AS expected_count, count(*) FILTER (is_filed) AS filed_count
FROM legs GROUP BY ALL HAVING expected_count <> filed_count
