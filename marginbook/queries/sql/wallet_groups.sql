WITH RECURSIVE payouts AS (
    SELECT DISTINCT account_id, lower(trim(to_address, ' ')) AS wallet FROM transfers
    WHERE wallet <> ''
), links AS (
    SELECT DISTINCT one.account_id AS reached, other.account_id AS neighbour
    FROM payouts AS one JOIN payouts AS other USING (wallet)
), reachable AS (
    SELECT account_id, account_id AS reached FROM transfers
    UNION
    SELECT account_id, neighbour FROM reachable JOIN links USING (reached)
)
SELECT account_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
