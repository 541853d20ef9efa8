SELECT account_id, CAST(year(filled_at) AS INTEGER) AS tax_year,
       coalesce(sum(fee) FILTER (fee > 0), 0) AS charges, -sum(fee) FILTER (fee < 0) AS rebates,
       count(*) FILTER (fee < 0) AS rebate_fills, sum(fee_amount) AS ledger_fees,
       -sum(fee) AS true_fees
FROM signed_fills WHERE filled_at IS NOT NULL
GROUP BY ALL HAVING rebate_fills > 0
