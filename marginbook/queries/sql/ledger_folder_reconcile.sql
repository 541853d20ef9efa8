WITH cells AS (
    SELECT file_id, source_row, account_id, file_name, header, fields, unnest(header) AS name,
           CASE folder WHEN 'Output' THEN file_name WHEN 'Trade_Data' THEN 'Trades.csv'
                       WHEN 'Buy_Side_Data' THEN 'USDC_Loans.csv'
                       WHEN 'Sell_Side_Data' THEN 'Crypto_Loans.csv' END AS ledger_name,
           CASE folder WHEN 'Output' THEN 'ledger' ELSE 'pair_files' END AS only_in
    FROM handed_in_records WHERE ends_with(file_name, '.csv')
), valued AS (
    SELECT DISTINCT * EXCLUDE (header, fields), named(name) AS text,
           read_time(text) AS as_time, read_number(text, 38, 18) AS as_number
    FROM cells
    WHERE ledger_name IN ('Trades.csv', 'USDC_Loans.csv', 'Crypto_Loans.csv')
      AND name NOT IN ('Running Sum', 'Block')
), contents AS (
    SELECT file_id, source_row, account_id, ledger_name, only_in, file_name,
           list([name, coalesce('t' || as_time, 'n' || as_number, 's' || text)] ORDER BY name)
               AS content
    FROM valued WHERE text IS NOT NULL GROUP BY ALL
), lined_up AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, ledger_name, content, only_in
                                 ORDER BY file_id, source_row) AS place
    FROM contents
)
SELECT file_id, source_row, account_id, ledger_name, only_in, file_name FROM lined_up
QUALIFY count(*) OVER (PARTITION BY account_id, ledger_name, content, place) = 1
