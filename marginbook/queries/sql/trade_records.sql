SELECT * REPLACE (read_number(fill_size, 20, 10) AS fill_size, read_number(price, 17, 8) AS price,
                  read_number(fee, 38, 18) AS fee)
FROM (SELECT file_id, source_row, account_id, named('createdAt') AS created_at,
             named('market') AS market,
             named('side') AS side, named('size') AS fill_size, named('price') AS price,
             named('fee') AS fee, is_current
      FROM upload_records WHERE file_name = 'Trades.csv')
