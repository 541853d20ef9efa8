WITH checked AS (
    SELECT *, list_filter(
        CASE file_name
            WHEN 'Transfers.csv' THEN ['createdAt', 'type', 'debitAsset', 'creditAsset',
                                       'debitAmount', 'creditAmount', 'transactionHash']
            WHEN 'Funding.csv' THEN ['effectiveAt', 'payment']
            WHEN 'Trades.csv' THEN ['createdAt', 'market', 'side', 'size', 'price', 'fee']
        END, lambda name: NOT list_contains(header, name)) AS absent
    FROM upload_headers
), judged AS (
    SELECT *, CASE WHEN absent IS NULL THEN 'unknown_name' WHEN header IS NULL THEN 'empty'
                   WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'accepted' END AS verdict
    FROM checked
), counted AS (
    SELECT file_id, count(*) AS records, count(*) FILTER (is_broken) AS broken
    FROM upload_lines GROUP BY ALL
)
SELECT file_id, account_id, file_name, verdict,
       CASE WHEN verdict = 'missing_columns'
            THEN array_to_string(absent, ',') END AS missing_columns,
       CASE WHEN verdict = 'accepted' THEN coalesce(records, 0) END AS record_count,
       CASE WHEN verdict = 'accepted' THEN coalesce(broken, 0) END AS broken_count,
       verdict = 'accepted' AND row_number() OVER (
           PARTITION BY account_id, file_name, verdict ORDER BY uploaded_at DESC, file_id DESC
       ) = 1 AS is_current
FROM judged LEFT JOIN counted USING (file_id)
