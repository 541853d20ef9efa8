SELECT * EXCLUDE (content), csv_lines(content) AS lines, csv_fields(lines[1]) AS header,
       coalesce(list_position(header, 'Date'), list_position(header, 'Ledger Date')) AS date_place,
       list_position(header, 'Block') AS block_place
FROM slice_requests JOIN ledger_files USING (account_id, folder)
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND ends_with(file_name, '.csv')
