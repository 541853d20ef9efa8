SELECT account_id, CAST(year(closed_at) AS INTEGER) AS tax_year,
       CASE WHEN NOT is_short
                 AND CAST(closed_at AS DATE) > CAST(opened_at AS DATE) + INTERVAL 1 YEAR
            THEN 'long' ELSE 'short' END AS term,
       count(*) AS lot_count, sum(cost) AS cost, sum(proceeds) AS proceeds, sum(gain) AS gain
FROM fifo_realized_gains
GROUP BY ALL
