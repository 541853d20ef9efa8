SELECT account_id, pair, block_no, first_fill_id, open_side, start_ts, end_ts, currency, principal
FROM blocks WHERE NOT is_open
