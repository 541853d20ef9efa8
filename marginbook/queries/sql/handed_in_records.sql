SELECT * FROM (
    SELECT *, csv_fields(line) AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line,
                 unnest(range(len(lines) - 1)) AS source_row
          FROM (SELECT * EXCLUDE (content), csv_lines(content) AS lines,
                       csv_fields(lines[1]) AS header
                FROM ledger_files)))
WHERE len(fields) <= len(header)
