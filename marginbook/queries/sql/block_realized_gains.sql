SELECT account_id, pair, block_no, open_side, start_ts, end_ts, cost, proceeds,
       proceeds - cost AS gross_gain, fees, proceeds - cost - fees AS net_gain
FROM blocks WHERE NOT is_open
