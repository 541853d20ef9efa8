WITH RECURSIVE years AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY tax_year) AS place
    FROM annual_tax_summary
), carried AS (
    SELECT account_id, place, CAST(0 AS DECIMAL(38, 18)) AS loss_in FROM years WHERE place = 1
    UNION ALL
    SELECT account_id, place + 1, greatest(loss_in - net_result, 0)
    FROM carried JOIN years USING (account_id, place)
)
SELECT account_id, tax_year, net_result, loss_in, greatest(net_result - loss_in, 0) AS taxable_gain,
       greatest(loss_in - net_result, 0) AS loss_out
FROM carried JOIN years USING (account_id, place)
