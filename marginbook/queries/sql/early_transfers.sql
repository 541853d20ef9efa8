SELECT * FROM transfers WHERE in_utc(received_at) < '2024-01-01'
