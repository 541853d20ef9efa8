WITH arrivals (kind, account_id, written, received_at) AS (
    SELECT 'fill', account_id, created_at, received_at FROM (SELECT DISTINCT * FROM fills)
    UNION ALL SELECT 'payment', account_id, effective_at, received_at FROM funding_payments
    UNION ALL SELECT 'transfer', account_id, created_at, received_at FROM transfers
)
SELECT account_id, CAST(date_trunc('month', read_time(written)) AS DATE) AS month_start,
       count(*) FILTER (kind = 'fill') AS late_fills,
       count(*) FILTER (kind = 'payment') AS late_payments,
       count(*) FILTER (kind = 'transfer') AS late_transfers,
       max(in_utc(received_at)) AS last_received_at
FROM arrivals
WHERE in_utc(received_at) >= month_start + INTERVAL 1 MONTH + INTERVAL 5 DAY
GROUP BY ALL
