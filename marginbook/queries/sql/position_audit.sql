SELECT account_id, pair,
       row_number() OVER (PARTITION BY account_id, pair ORDER BY place, block_no) - 1 AS row_no,
       fill_id, ledger_date, side, amount, price, total, fee_amount, fee_currency, running_sum,
       block_no
FROM (SELECT *, fill_id AS place FROM walked_fills
      UNION ALL BY NAME
      SELECT account_id, pair, block_no + 1 AS block_no, fill_id AS place
      FROM walked_fills WHERE running_sum = 0)
