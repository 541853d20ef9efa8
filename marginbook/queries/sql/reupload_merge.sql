WITH copies AS (
    SELECT * REPLACE (upper(side) AS side),
           row_number() OVER (PARTITION BY file_id, created_at, market, upper(side),
                                           fill_size, price, fee
                              ORDER BY source_row DESC) AS copy_no
    FROM csv_trades_ingest JOIN (SELECT file_id, uploaded_at FROM upload_files) USING (file_id)
    WHERE created_at IS NOT NULL AND market IS NOT NULL AND lower(side) IN ('buy', 'sell')
      AND fill_size > 0 AND price > 0
)
SELECT account_id, created_at, market, side, fill_size, price, fee, copy_no, count(*) AS file_count,
       last(file_id ORDER BY uploaded_at, file_id) AS file_id,
       last(source_row ORDER BY uploaded_at, file_id) AS source_row
FROM copies GROUP BY ALL
