SELECT ledger.*, file_id
FROM uploaded_funding_daily AS ledger JOIN upload_validation USING (account_id)
WHERE file_name = 'Funding.csv' AND is_current
