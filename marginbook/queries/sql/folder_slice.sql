WITH kept AS (
    SELECT * FROM cut_records WHERE is_in_range
), bounds AS (
    SELECT request_id, file_id, min(block) AS lowest, max(block) AS highest
    FROM (SELECT request_id, file_id, block FROM kept GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT request_id, file_id, source_row,
       concat(folder, '_', start_date, '_', end_date, '/', file_name) AS output_path, row_date,
       coalesce(array_to_string(others, '|'), '') AS other_fields
FROM kept LEFT JOIN bounds USING (request_id, file_id)
WHERE block_place IS NULL OR block BETWEEN lowest AND highest
QUALIFY block_place IS NULL OR array_to_string(others, '') <> ''
     OR source_row > min(source_row) OVER (PARTITION BY request_id, file_id)
