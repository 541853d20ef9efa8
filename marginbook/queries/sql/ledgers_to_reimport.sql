SELECT account_id, dataset,
       CASE WHEN earlier.entries IS NULL THEN 'inserted'
            WHEN later.entries IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
       coalesce(len(earlier.entries), 0) AS old_row_count,
       coalesce(len(later.entries), 0) AS new_row_count
FROM early_loan_ledger_contents AS earlier
FULL JOIN loan_ledger_contents AS later USING (account_id, dataset)
WHERE earlier.entries IS DISTINCT FROM later.entries
