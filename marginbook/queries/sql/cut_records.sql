SELECT *, coalesce(len(fields) > len(header), true) AS is_broken,
       read_time(fields[date_place]) AS row_date, read_number(fields[block_place], 38, 18) AS block,
       NOT is_broken AND date_place IS NOT NULL
           AND coalesce(CAST(row_date AS DATE) BETWEEN start_date AND end_date, true)
           AS is_in_range,
       list_filter(list_transform(header, lambda name, place: coalesce(fields[place], '')),
           lambda text, place: place <> date_place AND place IS DISTINCT FROM block_place
                               AND (place > 1 OR header[1] IS NOT NULL)) AS others
FROM (SELECT *, csv_fields(line) AS fields
      FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line,
                   unnest(range(len(lines) - 1)) AS source_row
            FROM file_cuts WHERE header IS NOT NULL))
