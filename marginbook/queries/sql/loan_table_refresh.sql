SELECT first_fill_id, account_id, pair, currency, start_ts,
       CASE WHEN earlier.is_open IS NULL THEN 'inserted'
            WHEN later.is_open IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
       earlier.end_ts AS old_end_ts, later.end_ts AS new_end_ts,
       earlier.principal AS old_principal, later.principal AS new_principal,
       earlier.is_open AS old_is_open, later.is_open AS new_is_open
FROM early_blocks AS earlier
FULL JOIN blocks AS later USING (first_fill_id, account_id, pair, currency, start_ts)
WHERE old_end_ts IS DISTINCT FROM new_end_ts OR old_principal <> new_principal
   OR old_is_open <> new_is_open
