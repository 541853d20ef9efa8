WITH of_fills AS (
    SELECT 'fills' AS source_table, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fills)) AS repeated_row,
           count(*) FILTER (read_time(created_at) IS NULL) AS bad_time,
           count(*) FILTER (market IS NULL) AS no_market,
           count(*) FILTER (NOT regexp_full_match(market, '[A-Z0-9]+-USD')) AS odd_market,
           count(*) FILTER (side IS NULL OR lower(side) NOT IN ('buy', 'sell')) AS bad_side,
           count(*) FILTER (fill_size IS NULL OR fill_size <= 0) AS bad_size,
           count(*) FILTER (price IS NULL OR price <= 0) AS bad_price,
           count(*) FILTER (fee IS NULL) AS no_fee
    FROM fills
), of_funding AS (
    SELECT 'funding_payments' AS source_table, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM funding_payments))
               AS repeated_row,
           count(*) FILTER (read_time(effective_at) IS NULL) AS bad_time,
           count(*) FILTER (read_number(payment, 38, 18) IS NULL) AS bad_payment
    FROM funding_payments
), of_transfers AS (
    SELECT 'transfers' AS source_table, count(*) AS total_rows,
           count(*) FILTER (read_time(created_at) IS NULL) AS bad_time,
           count(*) FILTER (debit_asset IS NULL) AS no_asset,
           count(*) FILTER (debit_amount IS NULL OR debit_amount <= 0) AS bad_amount
    FROM transfers
), counts AS (
    SELECT * FROM of_fills UNION ALL BY NAME SELECT * FROM of_funding
    UNION ALL BY NAME SELECT * FROM of_transfers
)
SELECT source_table, problem, problem_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source_table, total_rows))
      INTO NAME problem VALUE problem_rows)
