SELECT account_id, named('effectiveAt') AS effective_at, named('payment') AS payment
FROM upload_records WHERE file_name = 'Funding.csv' AND is_current
