SELECT account_id, pair, block_no, start_ts, end_ts, currency, principal, is_open
FROM blocks WHERE open_side = 'Buy'
