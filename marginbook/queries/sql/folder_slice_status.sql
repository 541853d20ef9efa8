WITH seen AS (
    SELECT request_id, file_id, count(*) FILTER (NOT is_broken) AS whole,
           count(*) FILTER (is_broken) AS broken, bool_or(is_in_range) AS has_rows_in_range
    FROM cut_records GROUP BY ALL
), saved AS (
    SELECT request_id, file_id, count(*) AS written FROM folder_slice GROUP BY ALL
)
SELECT request_id, file_id, account_id, file_name,
       CASE WHEN date_place IS NULL THEN 'no_date_column' WHEN written > 0 THEN 'saved'
            WHEN has_rows_in_range THEN 'nothing_left' ELSE 'no_data_in_range' END AS outcome,
       coalesce(whole, 0) AS rows_read, coalesce(broken, 0) AS rows_broken,
       coalesce(written, 0) AS rows_written
FROM file_cuts LEFT JOIN seen USING (request_id, file_id)
LEFT JOIN saved USING (request_id, file_id)
