WITH timed AS (SELECT *, read_time(created_at) AS moved_at FROM transfers)
SELECT sent.transfer_id AS withdrawal_id, got.transfer_id AS deposit_id,
       sent.account_id AS from_account_id, got.account_id AS to_account_id,
       sent.moved_at AS withdrawn_at, got.moved_at AS deposited_at,
       got.debit_asset AS currency, got.debit_amount AS amount
FROM timed AS sent
JOIN timed AS got ON sent.credit_asset = got.debit_asset AND sent.credit_amount = got.debit_amount
WHERE upper(sent.transfer_type) IN ('FAST_WITHDRAWAL', 'WITHDRAWAL')
  AND upper(got.transfer_type) = 'DEPOSIT' AND sent.account_id <> got.account_id
  AND got.moved_at BETWEEN sent.moved_at AND sent.moved_at + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY withdrawal_id ORDER BY deposited_at, deposit_id) = 1
    AND row_number() OVER (PARTITION BY deposit_id ORDER BY withdrawn_at DESC, withdrawal_id) = 1
