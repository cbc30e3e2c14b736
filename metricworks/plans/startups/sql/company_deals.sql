-- with: market_participants
SELECT company_id, category_code, funding_total, unnest(deals, recursive := true)
FROM market_participants
