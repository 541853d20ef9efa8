SELECT account_id, pair, base_asset(pair) AS base_asset, count(*) AS fill_count
FROM signed_fills WHERE pair IS NOT NULL GROUP BY account_id, pair
