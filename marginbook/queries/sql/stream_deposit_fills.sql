SELECT transfer_id, fill_id, account_id, deposited_at, filled_at, credit_amount, pair, total
FROM (SELECT *, read_time(created_at) AS deposited_at FROM transfers
      WHERE upper(transfer_type) = 'DEPOSIT')
JOIN usable_fills USING (account_id)
WHERE filled_at >= deposited_at AND filled_at < deposited_at + INTERVAL 60 MINUTE
