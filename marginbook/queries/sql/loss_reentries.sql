SELECT account_id, pair, block_no, open_side, end_ts, cost - proceeds AS loss,
       lead(block_no) OVER by_side AS next_block_no, lead(start_ts) OVER by_side AS next_start_ts
FROM blocks
WINDOW by_side AS (PARTITION BY account_id, pair, open_side ORDER BY block_no)
QUALIFY NOT is_open AND proceeds < cost AND next_start_ts <= end_ts + INTERVAL 720 HOUR
