SELECT transfer_id, account_id, upper(status) AS status, ledger_date, currency, amount,
       listing_count
FROM current_listings WHERE upper(status) IN ('PENDING', 'QUEUED')
