SELECT * EXCLUDE (open_side) FROM loan_legs WHERE open_side = 'Sell'
