SELECT account_id, fill_id, ledger_date, pair, side, amount, price, total, fee_amount, fee_currency
FROM signed_fills
