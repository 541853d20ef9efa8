SELECT * FROM fills WHERE in_utc(received_at) < '2024-01-01'
