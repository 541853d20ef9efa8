SELECT *, epoch_us(latest_before) - epoch_us(created_at) AS behind_micros
FROM (SELECT account_id, fill_id, filled_at AS created_at,
             max(filled_at) OVER (PARTITION BY account_id ORDER BY fill_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM signed_fills)
WHERE created_at < latest_before
