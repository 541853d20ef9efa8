SELECT account_id, pair, block_no, fill_id, ledger_date, position_before,
       running_sum AS position_after, (open_side = 'Buy') = (running_sum < 0) AS is_uncovered
FROM walked_fills WHERE sign(position_before) * sign(running_sum) < 0
