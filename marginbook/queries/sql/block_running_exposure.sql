SELECT account_id, pair, block_no, fill_id, open_side, exposure,
       row_number() OVER (PARTITION BY account_id, pair, block_no
           ORDER BY CASE WHEN open_side = 'Buy' THEN -exposure ELSE exposure END, fill_id
       ) = 1 AS sets_principal
FROM walked_fills
