SELECT *, read_time(effective_at) AS paid_at, read_number(payment, 38, 18) AS paid
FROM funding_payments
WHERE paid_at IS NOT NULL
