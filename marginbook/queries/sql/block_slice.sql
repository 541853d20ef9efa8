WITH kept AS (
    SELECT * FROM position_audit WHERE fill_id IS NULL OR year(ledger_date) = 2023
), bounds AS (
    SELECT account_id, pair, min(block_no) AS lowest, max(block_no) AS highest
    FROM (SELECT account_id, pair, block_no FROM kept GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT kept.* FROM kept JOIN bounds USING (account_id, pair)
WHERE block_no BETWEEN lowest AND highest
QUALIFY fill_id IS NOT NULL OR row_no > min(row_no) OVER (PARTITION BY account_id, pair)
