SELECT * EXCLUDE (content), csv_lines(content) AS lines, csv_fields(lines[1]) AS header
FROM upload_files
