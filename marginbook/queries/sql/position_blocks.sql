SELECT account_id, pair, block_no, first_fill_id, last_fill_id, fill_count, open_side, start_ts,
       end_ts, end_position, is_open
FROM blocks
