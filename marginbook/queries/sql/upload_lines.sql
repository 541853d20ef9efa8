SELECT *, csv_fields(line) AS fields, coalesce(len(fields) > len(header), true) AS is_broken
FROM (SELECT file_id, header, unnest(lines[2:]) AS line, unnest(range(len(lines) - 1)) AS source_row
      FROM upload_headers WHERE header IS NOT NULL)
