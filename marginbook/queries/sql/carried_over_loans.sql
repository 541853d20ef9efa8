SELECT account_id, pair, block_no, loan.start_ts, end_ts, currency, principal, is_open
FROM blocks AS loan LEFT JOIN year_end_carry_over USING (account_id, pair)
WHERE block_no >= coalesce(closed_blocks, 0)
