SELECT currency, CAST(year(start_ts) AS INTEGER) AS tax_year,
       CAST(row_number() OVER (PARTITION BY currency, year(start_ts)
                               ORDER BY principal DESC, first_fill_id) AS INTEGER) AS loan_rank,
       account_id, pair, block_no, start_ts, principal, is_open
FROM blocks QUALIFY loan_rank <= 10
