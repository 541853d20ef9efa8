SELECT *, realized_gain + lending_interest - trading_fees - margin_fees AS net_result
FROM (SELECT account_id, CAST(year(ledger_date) AS INTEGER) AS tax_year,
             count(gross_gain) AS closed_blocks, coalesce(sum(gross_gain), 0) AS realized_gain,
             coalesce(sum(fee), 0) AS trading_fees,
             coalesce(-sum(funded) FILTER (funded < 0), 0) AS margin_fees,
             coalesce(sum(funded) FILTER (funded >= 0), 0) AS lending_interest
      FROM (SELECT account_id, ledger_date, fee FROM usable_fills
            UNION ALL BY NAME
            SELECT account_id, end_ts AS ledger_date, gross_gain FROM block_realized_gains
            UNION ALL BY NAME
            SELECT account_id, ledger_date, CAST(amount AS DECIMAL(38, 18)) AS funded
            FROM funding_daily)
      GROUP BY ALL)
